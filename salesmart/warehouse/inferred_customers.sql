-- The customers whom direct sales name but who were never delivered.
SELECT customer_key, buyer::BIGINT AS original_customer_id, agent_id AS sales_agent_key, count(*) AS sale_count,
    coalesce(sum(amount), 0) AS revenue, min(delivered_at) AS first_seen
FROM (${current_sales})
WHERE feed = 'direct' AND identified AND buyer NOT IN (SELECT customer_id::VARCHAR FROM direct_customers)
GROUP BY ALL
