-- The ten best-selling products per pictured country and year.
WITH sold AS (
    SELECT year(bought_date)::INT AS year_key, country_name, product_id, product_name,
        coalesce(sum(amount), 0) AS revenue, coalesce(sum(qty), 0)::BIGINT AS units
    FROM (${described_sales}) WHERE bought_date IS NOT NULL AND country_name IS NOT NULL GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY year_key, country_name ORDER BY revenue DESC, product_id))::INT AS rank
FROM sold
QUALIFY rank <= 10
