-- The fact keys with more than one row.
SELECT sales_key, count(*) AS row_count, count(DISTINCT (feed, reseller_id, transaction_id)) AS sale_count,
    count(DISTINCT product_key) AS product_count, count(DISTINCT channel_key) AS channel_count
FROM (${matched_sales})
GROUP BY ALL
HAVING row_count > 1
