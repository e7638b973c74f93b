-- The dimension members that fail a value test.
WITH names AS (
    SELECT *, unnest(['not_null', 'unique', 'accepted_values']) AS test_name,
        unnest([channel_name IS NULL, namesakes > 1, channel_name NOT IN ('in-store', 'web', 'mobile app')]) AS fails
    FROM (SELECT *, count(channel_name) OVER (PARTITION BY channel_name) AS namesakes FROM channels)
)
SELECT 'dim_channel' AS table_name, test_name, channel_id::VARCHAR AS member_key, channel_name AS text_value,
    NULL::DOUBLE AS number_value
FROM names WHERE fails
UNION ALL
SELECT 'dim_product', 'positive', product_key, NULL, product_price FROM (${product_dimension}) WHERE product_price <= 0
UNION ALL
SELECT 'dim_sales_agent', 'range', sales_agent_key::VARCHAR, NULL, commission_pct
FROM (${agent_dimension}) WHERE commission_pct NOT BETWEEN 0 AND 1
UNION ALL
SELECT 'dim_customer', 'not_null', customer_key, NULL, NULL FROM (${customer_dimension}) WHERE customer_email IS NULL
