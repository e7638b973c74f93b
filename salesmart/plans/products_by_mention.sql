-- Each current product under its id and under its name.
SELECT unnest([true, false]) AS by_id, unnest([product_id, name]) AS mention, * EXCLUDE (delivered_at)
FROM (${current_products})
