-- Reseller sales whose pictured city is not that of the product which their name finds.
WITH sales AS (
    SELECT product_name, series_city,
        (CASE WHEN abs(total_amount) < 1e15 THEN total_amount END)::VARCHAR::DECIMAL(18, 3) AS amount
    FROM (SELECT 1 AS format, * FROM (${raw_type1_sales}) UNION ALL SELECT 2, * FROM (${raw_type2_sales}))
    QUALIFY row_number() OVER (PARTITION BY format, reseller_id, transaction_id ORDER BY loaded_timestamp DESC) = 1
), catalogue AS (${current_products})
SELECT product_name, series_city, product_id, city AS product_city,
    (SELECT min(product_id) FROM catalogue WHERE name = product_name AND city = series_city) AS better_product_id,
    count(*) AS sale_count, coalesce(sum(amount), 0) AS revenue
FROM sales
JOIN (FROM catalogue QUALIFY product_id = min(product_id) OVER (PARTITION BY name)) ON name = product_name
WHERE series_city != city
GROUP BY product_name, series_city, product_id, city
