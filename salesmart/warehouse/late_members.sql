-- The sales delivered before their product, reseller or customer.
WITH members AS (
    SELECT 'product' AS dimension_name, product_id AS member_id, min(delivered_at) AS known_at
    FROM products GROUP BY ALL
    UNION ALL
    SELECT 'reseller', reseller_id::VARCHAR, min(delivered_at) FROM resellers GROUP BY ALL
    UNION ALL
    SELECT 'customer', customer_id::VARCHAR, min(delivered_at) FROM direct_customers GROUP BY ALL
), needs AS (
    SELECT feed, agent_id, transaction_id, delivered_at,
        unnest(['product', if(feed = 'direct', 'customer', 'reseller')]) AS dimension_name,
        unnest([product_id, if(feed = 'direct', buyer, agent_id::VARCHAR)]) AS member_id
    FROM (${described_sales})
)
SELECT * EXCLUDE (delivered_at), (epoch_us(known_at) - epoch_us(delivered_at)) // 3600000000 AS wait_hours
FROM needs JOIN members USING (dimension_name, member_id)
WHERE known_at > delivered_at
