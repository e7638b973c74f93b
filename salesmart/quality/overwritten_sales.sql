-- The reseller sales that an upsert by transaction id alone keeps and loses.
WITH sales AS (FROM (${current_sales}) WHERE feed != 'direct'), judged AS (
    SELECT *, EXISTS (
        FROM sales later
        WHERE later.feed = s.feed AND later.transaction_id = s.transaction_id AND later.delivered_at > s.delivered_at
    ) AS lost
    FROM sales s
)
SELECT feed, agent_id, count(*) AS sale_count, count(*) FILTER (NOT lost) AS kept_sales,
    count(*) FILTER (lost) AS lost_sales, coalesce(sum(amount) FILTER (lost), 0) AS lost_revenue
FROM judged
GROUP BY ALL
