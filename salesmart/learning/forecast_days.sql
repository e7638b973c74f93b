-- The agents and days that are forecast, with what was sold and the mean of the last four known weeks.
WITH sales AS (FROM (${current_sales})), agents AS (
    SELECT agent_id, count(*) FILTER (bought_date >= DATE '2024-09-03') / 28 AS baseline
    FROM sales WHERE bought_date BETWEEN DATE '2015-01-01' AND DATE '2024-09-30' GROUP BY agent_id
), days AS (SELECT *, DATE '2024-10-01' + unnest(range(92))::INT AS date_value FROM agents)
SELECT d.*, count(bought_date) AS actual
FROM days d LEFT JOIN sales s ON s.agent_id = d.agent_id AND bought_date = date_value
GROUP BY ALL
