-- Every version of each direct customer.
WITH deliveries AS (
    SELECT DISTINCT *, [first_name, last_name, email, phone_number, address, city, country, postal_code] AS details
    FROM direct_customers
), starts AS (
    SELECT * EXCLUDE (details, delivered_at), delivered_at AS valid_from
    FROM deliveries
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY delivered_at)
)
SELECT *, (row_number() OVER in_time)::INT AS version, lead(valid_from) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from)
