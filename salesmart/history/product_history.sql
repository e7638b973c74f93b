-- Every version of each product.
WITH starts AS (
    SELECT product_id, name, city, price, delivered_at AS valid_from
    FROM (${product_deliveries})
    QUALIFY (name, city, price) IS DISTINCT
    FROM lag((name, city, price)) OVER (PARTITION BY product_id ORDER BY delivered_at)
)
SELECT *, (row_number() OVER in_time)::INT AS version, lead(valid_from) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from)
