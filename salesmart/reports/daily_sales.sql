-- A gapless daily series per agent.
WITH sales AS (FROM (${current_sales}) WHERE in_calendar), days AS (
    SELECT agent_id,
        unnest((SELECT generate_series(min(bought_date), max(bought_date), INTERVAL 1 DAY) FROM sales))::DATE
        AS date_value
    FROM (SELECT DISTINCT agent_id FROM sales)
), totals AS (
    SELECT d.*, count(feed) AS sale_count, coalesce(sum(amount), 0) AS revenue
    FROM days d LEFT JOIN sales s ON s.agent_id = d.agent_id AND bought_date = date_value
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY agent_id ORDER BY date_value ROWS 6 PRECEDING) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY agent_id, date_trunc('quarter', date_value) ORDER BY date_value) AS revenue_qtd
FROM totals
