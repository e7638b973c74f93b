-- The resellers' buyers and the direct customers.
SELECT customer_key, NULL::BIGINT AS original_customer_id, * EXCLUDE (customer_key, first_seen, last_seen)
FROM (${reseller_customers})
UNION ALL
SELECT md5('0-' || customer_id), * EXCLUDE (delivered_at), 0
FROM direct_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivered_at DESC) = 1
