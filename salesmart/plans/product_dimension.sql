-- The product dimension.
SELECT md5(product_id) AS product_key, product_id AS original_product_id, name AS product_name, geography_key,
    price AS product_price
FROM (${current_products})
