-- All rows of both reseller feeds.
FROM (${raw_type1_sales}) UNION ALL FROM (${raw_type2_sales})
