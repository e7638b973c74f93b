-- The staging table of the direct feed.
SELECT * REPLACE (NULL::DECIMAL(18, 3) AS commissionpaid, NULL::DECIMAL(18, 3) AS commissionpct)
FROM (${staged_sales})
WHERE reseller_id = 0
