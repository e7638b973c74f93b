-- The nested feed under the flat feed's column names, which the first, empty branch supplies.
(FROM (${raw_type1_sales}) WHERE false)
UNION ALL
SELECT transaction_id, reseller_id, product_name, qty, total_amount, sales_channel, unnest(s.customer),
    series_city, created_date, delivered_at
FROM reseller_type2_sales s
