-- The current sales totalled per agent and day.
SELECT agent_id, bought_date, count(*) AS sale_count, coalesce(sum(qty), 0)::BIGINT AS units,
    coalesce(sum(amount), 0) AS revenue
FROM (${current_sales})
GROUP BY ALL
