-- Each month's current sales, and how many have moved in or out since July 2024.
WITH sales AS (
    SELECT n.bought_month, n.amount, o.bought_month AS old_month,
        o.delivered_at IS NOT NULL AND o.bought_month IS DISTINCT FROM n.bought_month AS moved
    FROM (${current_sales}) n LEFT JOIN (${sales_before_july}) o USING (feed, agent_id, transaction_id)
), entries AS (
    SELECT bought_month, amount, moved, true AS is_here FROM sales
    UNION ALL
    SELECT old_month, NULL, false, false FROM sales WHERE moved
)
SELECT bought_month, count(*) FILTER (is_here) AS sale_count, coalesce(sum(amount), 0) AS revenue,
    count(*) FILTER (moved) AS moved_in, count(*) FILTER (NOT is_here) AS moved_out
FROM entries
GROUP BY ALL
