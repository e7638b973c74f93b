-- How late and how regularly each agent delivers.
WITH firsts AS (
    SELECT *, (timezone('UTC', delivered_at)::DATE - bought_date)::INT AS days
    FROM (${sale_versions})
    QUALIFY row_number() OVER (PARTITION BY feed, agent_id, transaction_id ORDER BY delivered_at) = 1
), lags AS (
    SELECT feed, agent_id, count(*) AS sale_count, count(*) FILTER (days > 7) AS late_sales,
        list(days ORDER BY days)[(count(days) * 50 + 99) // 100] AS median_lag,
        list(days ORDER BY days)[(count(days) * 95 + 99) // 100] AS p95_lag
    FROM firsts GROUP BY ALL
), gaps AS (
    SELECT *, epoch_us(delivered_at) - epoch_us(lag(delivered_at) OVER in_time) AS gap
    FROM (SELECT DISTINCT feed, agent_id, delivered_at FROM (${delivered_sales}))
    WINDOW in_time AS (PARTITION BY feed, agent_id ORDER BY delivered_at)
)
FROM lags JOIN (
    SELECT feed, agent_id, max(delivered_at) AS last_delivery, max(gap) // 3600000000 AS longest_gap_hours
    FROM gaps GROUP BY ALL
) USING (feed, agent_id)
