-- The customer dimension without the details of those whose rows were all delivered before 2023.
WITH activity AS (
    SELECT 0 AS agent_id, customer_id::VARCHAR AS buyer, delivered_at, true AS has_details FROM direct_customers
    UNION ALL SELECT 0, customer_id::VARCHAR, delivered_at, false FROM direct_sales
    UNION ALL SELECT reseller_id, customer_email, delivered_at, true FROM reseller_type1_sales
    UNION ALL SELECT reseller_id, customer.email, delivered_at, true FROM reseller_type2_sales
), inactive AS (
    SELECT md5(agent_id || '-' || coalesce(buyer, ${null_field})) AS customer_key,
        count(*) FILTER (has_details) AS raw_rows
    FROM activity
    GROUP BY agent_id, buyer
    HAVING max(delivered_at) < TIMESTAMPTZ '2023-01-01 00:00:00+00'
)
SELECT customer_key, original_customer_id,
    if(raw_rows IS NULL, customer_first_name, NULL) AS customer_first_name,
    if(raw_rows IS NULL, customer_last_name, NULL) AS customer_last_name,
    if(raw_rows IS NULL, customer_email, NULL) AS customer_email,
    if(raw_rows IS NULL, customer_phone, NULL) AS customer_phone,
    if(raw_rows IS NULL, customer_address, NULL) AS customer_address,
    if(raw_rows IS NULL, customer_city, NULL) AS customer_city,
    if(raw_rows IS NULL, customer_country, NULL) AS customer_country,
    if(raw_rows IS NULL, customer_postal_code, NULL) AS customer_postal_code,
    sales_agent_key, raw_rows IS NOT NULL AS erased, coalesce(raw_rows, 0) AS raw_rows_erased
FROM (${customer_dimension})
LEFT JOIN inactive USING (customer_key)
