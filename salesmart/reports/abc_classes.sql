-- Products classed by their cumulative share of revenue.
WITH sold AS (
    SELECT product_id, count(feed) AS sale_count, coalesce(sum(amount), 0) AS revenue
    FROM (SELECT DISTINCT product_id FROM products) LEFT JOIN (${described_sales}) USING (product_id)
    GROUP BY ALL
), ranked AS (
    SELECT product_id, row_number() OVER best_first AS rank, sum(revenue) OVER best_first AS earned,
        sum(revenue) OVER () AS total
    FROM sold WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT sold.*, rank, earned::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN rank IS NULL THEN 'D' WHEN (earned - revenue) * 100 < total * 80 THEN 'A'
        WHEN (earned - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM sold LEFT JOIN ranked USING (product_id)
