-- Each identified buyer's whole purchase history.
WITH sales AS (
    SELECT *, bought_date - lag(bought_date) OVER (PARTITION BY agent_id, buyer ORDER BY bought_date) AS gap,
        count(channel_name) OVER (PARTITION BY agent_id, buyer, channel_name) AS channel_sales
    FROM (${described_sales}) WHERE identified
)
SELECT agent_id, buyer, count(*) AS sale_count, coalesce(sum(qty), 0)::BIGINT AS units,
    coalesce(sum(amount), 0) AS revenue, min(bought_date) AS first_date, max(bought_date) AS last_date,
    count(DISTINCT bought_date) AS active_days, nullif(max(gap), 0)::INT AS longest_gap_days,
    first(channel_name ORDER BY channel_sales DESC, channel_name) AS main_channel
FROM sales
GROUP BY ALL
