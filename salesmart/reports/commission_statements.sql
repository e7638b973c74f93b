-- Each reseller's monthly sales, refunds and commission.
WITH months AS (
    SELECT agent_id AS reseller_id, bought_month, reseller_name, commission_pct, count(*) AS sale_count,
        coalesce(sum(amount) FILTER (amount > 0), 0) AS gross, coalesce(sum(amount) FILTER (amount < 0), 0) AS refunds,
        coalesce(sum(amount), 0) AS revenue
    FROM (${described_sales})
    WHERE feed != 'direct' AND bought_month IS NOT NULL
    GROUP BY ALL
)
SELECT *, commission_pct * revenue AS commission_due,
    commission_pct * sum(revenue) OVER (PARTITION BY reseller_id, bought_month // 100 ORDER BY bought_month)
        AS commission_ytd
FROM months
