-- The staging table of the nested reseller feed.
SELECT * EXCLUDE (feed) FROM (${staged_reseller_sales}) WHERE feed = 'type2'
