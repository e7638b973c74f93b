-- The months of a table stored before July 2024, once its second quarter is restated.
WITH stored AS (${sales_before_july}), restated AS (
    SELECT n.* FROM (${current_sales}) n LEFT JOIN stored o USING (feed, agent_id, transaction_id)
    WHERE n.bought_month BETWEEN 202404 AND 202406 OR o.bought_month BETWEEN 202404 AND 202406
), final AS (
    SELECT bought_month, amount, true AS is_restated FROM restated
    UNION ALL
    SELECT bought_month, amount, false FROM stored ANTI JOIN restated USING (feed, agent_id, transaction_id)
)
SELECT bought_month, count(*) AS sale_count, coalesce(sum(amount), 0) AS revenue,
    count(*) FILTER (is_restated) AS restated_sales
FROM final
GROUP BY ALL
