-- Each month's sales as known at its close and as they are now.
WITH versions AS (
    SELECT DISTINCT feed, agent_id, transaction_id, bought_month, amount, delivered_at,
        timezone('UTC', date_trunc('month', bought_date)::TIMESTAMP + INTERVAL '1 month 5 days') AS closed_at
    FROM (${sale_versions})
), sides AS (
    SELECT feed, bought_month, amount, true AS reported
    FROM versions v
    WHERE delivered_at < closed_at AND NOT EXISTS (
        FROM versions n
        WHERE n.feed = v.feed AND n.agent_id = v.agent_id AND n.transaction_id = v.transaction_id
            AND n.delivered_at > v.delivered_at AND n.delivered_at < v.closed_at
    )
    UNION ALL
    SELECT feed, bought_month, amount, false FROM (${current_sales}) WHERE bought_month IS NOT NULL
)
SELECT feed, bought_month, count(*) FILTER (reported) AS reported_sales,
    count(*) FILTER (NOT reported) AS current_sales,
    coalesce(sum(amount) FILTER (reported), 0) AS reported_revenue,
    coalesce(sum(amount) FILTER (NOT reported), 0) AS current_revenue,
    current_revenue - reported_revenue AS restated_by
FROM sides
GROUP BY feed, bought_month
