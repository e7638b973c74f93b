-- Recency, frequency and spend scores at the start of 2025.
WITH buyers AS (
    SELECT agent_id, buyer, (DATE '2025-01-01' - max(bought_date))::INT AS recency_days,
        count(DISTINCT bought_date) AS frequency, coalesce(sum(amount), 0) AS revenue
    FROM (${current_sales}) WHERE identified AND year(bought_date) BETWEEN 2015 AND 2024 GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
