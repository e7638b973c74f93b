-- The direct sales deliveries that start a new version.
WITH deliveries AS (
    SELECT DISTINCT *, (customer_id, product_id, amount, qty, channel_id, bought_date) AS content FROM direct_sales
), changes AS (
    SELECT * EXCLUDE (content) FROM deliveries
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY transaction_id ORDER BY delivered_at)
)
SELECT *, (row_number() OVER (PARTITION BY transaction_id ORDER BY delivered_at))::INT AS version FROM changes
