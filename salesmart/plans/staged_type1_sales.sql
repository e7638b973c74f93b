-- The staging table of the flat reseller feed.
SELECT * EXCLUDE (feed, product_name, created_date) FROM (${staged_reseller_sales}) WHERE feed = 'type1'
