-- The buyers of each monthly cohort who are active in later months.
WITH sales AS (
    SELECT *, if(agent_id = 0, 'direct', 'reseller') AS route, min(bought_month) OVER same_buyer AS cohort_month,
        date_diff('month', min(bought_date) OVER same_buyer, bought_date)::INT AS months_since
    FROM (${current_sales}) WHERE identified AND in_calendar
    WINDOW same_buyer AS (PARTITION BY agent_id, buyer)
), cohorts AS (
    SELECT route, cohort_month, count(DISTINCT customer_key) AS cohort_size FROM sales GROUP BY ALL
)
SELECT route, cohort_month, months_since, count(DISTINCT customer_key) AS active_buyers, cohort_size,
    active_buyers / cohort_size AS retention, coalesce(sum(amount), 0) AS revenue
FROM sales JOIN cohorts USING (route, cohort_month)
GROUP BY route, cohort_month, months_since, cohort_size
