-- Delivered rows, sales and fact rows per feed and agent.
WITH delivered AS (
    SELECT feed, agent_id, count(*) AS delivered_rows, count(*) FILTER (age > 1) AS superseded_rows
    FROM (
        SELECT *, rank() OVER (PARTITION BY feed, agent_id, transaction_id ORDER BY delivered_at DESC) AS age
        FROM (${delivered_sales})
    )
    GROUP BY ALL
), sales AS (
    SELECT feed, agent_id, count(*) AS sale_count, coalesce(sum(amount), 0) AS sale_revenue
    FROM (${current_sales}) GROUP BY ALL
), fact AS (
    SELECT feed, reseller_id AS agent_id, count(*) AS fact_rows, coalesce(sum(amount), 0) AS fact_revenue
    FROM (${matched_sales}) GROUP BY ALL
)
SELECT *, delivered_rows - superseded_rows - sale_count AS copy_rows, fact_rows - sale_count - copy_rows AS fanout_rows
FROM delivered JOIN sales USING (feed, agent_id) JOIN fact USING (feed, agent_id)
