-- Monthly commission at today's rate and at each day's own.
WITH sales AS (
    SELECT *, timezone('UTC', (bought_date + 1)::TIMESTAMP) AS day_end
    FROM (${described_sales}) WHERE bought_date IS NOT NULL AND sales_agent_key != 0
)
SELECT agent_id AS reseller_id, bought_month, count(*) AS sale_count,
    count(*) - count(r.commission_pct) AS unrated_sales,
    coalesce(fsum(s.commission_pct * amount), 0) AS commission_current,
    coalesce(fsum(r.commission_pct * amount), 0) AS commission_in_force
FROM sales s
ASOF LEFT JOIN (${reseller_deliveries}) r ON r.reseller_id = agent_id AND day_end > r.delivered_at
GROUP BY agent_id, bought_month
