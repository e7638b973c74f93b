-- The row that counts for each product and delivery.
SELECT product_id, name, city, price, price::VARCHAR::DECIMAL(18, 3) AS money_price, delivered_at
FROM (SELECT * REPLACE (CASE WHEN abs(price) < 1e15 THEN price END AS price) FROM products)
QUALIFY row_number() OVER (PARTITION BY product_id, delivered_at ORDER BY name, city, price) = 1
