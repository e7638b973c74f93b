-- The direct sales delivered before their customer, once both streams have ended.
SELECT DISTINCT transaction_id, delivered_at, customer_id,
    CASE WHEN first_seen <= delivered_at + INTERVAL 168 HOUR THEN first_seen END AS known_at,
    if(known_at IS NULL, 'timed_out', 'arrived') AS status
FROM direct_sales
LEFT JOIN (SELECT customer_id, min(delivered_at) AS first_seen FROM direct_customers GROUP BY ALL) USING (customer_id)
WHERE customer_id IS NOT NULL AND (first_seen <= delivered_at) IS NOT TRUE
