-- Every row of the three sales feeds under shared names, as delivered.
SELECT 'direct' AS feed, 0::BIGINT AS agent_id, transaction_id, customer_id::VARCHAR AS buyer,
    product_id AS product, channel_id::VARCHAR AS channel, qty, amount, bought_date AS date_text, delivered_at
FROM direct_sales
UNION ALL
SELECT 'type1', reseller_id, transaction_id, customer_email, product_name, sales_channel, quantity,
    total_amount, created_date, delivered_at
FROM reseller_type1_sales
UNION ALL
SELECT 'type2', reseller_id, transaction_id, s.customer.email, product_name, sales_channel, qty,
    total_amount, created_date, delivered_at
FROM reseller_type2_sales s
