-- Totals by every combination of quarter, agent and channel.
SELECT grouping(quarter_key, agent_id, channel_name)::INT AS level, quarter_key, agent_id, channel_name,
    count(*) AS sale_count, coalesce(sum(qty), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue,
    count(DISTINCT customer_key) FILTER (identified) AS buyers
FROM (SELECT *, (year(bought_date) * 10 + quarter(bought_date))::INT AS quarter_key FROM (${described_sales}))
GROUP BY CUBE (quarter_key, agent_id, channel_name)
HAVING sale_count > 0
