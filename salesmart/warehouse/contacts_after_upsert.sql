-- The customer rows left when those from 2024 on replace earlier ones by email.
SELECT customer_id, email, last_name, city, delivered_at
FROM direct_customers
QUALIFY email IS NULL
    OR delivered_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    OR max(delivered_at) OVER (PARTITION BY email) < TIMESTAMPTZ '2024-01-01 00:00:00+00'
