-- The buyers known by the end of June 2024, and whether they bought in the next 90 days.
SELECT agent_id, buyer, count(*) FILTER (bought_date BETWEEN DATE '2015-01-01' AND DATE '2024-06-30') AS prior_sales,
    bool_or(bought_date BETWEEN DATE '2024-07-01' AND DATE '2024-09-28') AS bought_again
FROM (${current_sales})
WHERE identified
GROUP BY ALL
HAVING prior_sales > 0
