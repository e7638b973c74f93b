-- Weekly revenue per channel against the year before.
WITH weeks AS (
    SELECT strftime(bought_date, '%G%V')::BIGINT AS week_key, channel_name,
        date_trunc('week', bought_date)::DATE AS first_day_of_week, count(*) AS sale_count,
        coalesce(sum(amount), 0) AS revenue
    FROM (${described_sales}) WHERE in_calendar GROUP BY ALL
)
SELECT w.*, p.revenue AS prior_revenue, w.revenue::DOUBLE / nullif(p.revenue, 0)::DOUBLE AS ratio
FROM weeks w LEFT JOIN weeks p ON p.week_key = w.week_key - 100 AND p.channel_name IS NOT DISTINCT FROM w.channel_name
