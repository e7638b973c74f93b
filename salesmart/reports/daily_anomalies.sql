-- The days on which a feed's sales jump or collapse.
WITH sales AS (FROM (${current_sales}) WHERE in_calendar), days AS (
    SELECT feed, unnest(generate_series(min(bought_date), max(bought_date), INTERVAL 1 DAY))::DATE AS date_value
    FROM sales GROUP BY feed
), series AS (
    SELECT d.*, count(bought_date) AS sale_count
    FROM days d LEFT JOIN sales s ON s.feed = d.feed AND bought_date = date_value
    GROUP BY ALL
), judged AS (
    SELECT d.*, median(e.sale_count) AS baseline
    FROM series d JOIN series e ON e.feed = d.feed AND d.date_value - e.date_value IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL HAVING count(*) = 8
)
SELECT *,
    CASE WHEN sale_count >= 2 * baseline + 10 THEN 'spike' WHEN baseline >= 2 * sale_count + 10 THEN 'drop' END AS kind
FROM judged
WHERE kind IS NOT NULL
