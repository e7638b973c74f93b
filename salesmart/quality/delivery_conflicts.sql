-- Products and resellers that one delivery describes in more than one way.
WITH variants AS (
    SELECT DISTINCT 'product' AS member_kind, product_id AS member_id, delivered_at, name, city,
        CASE WHEN abs(price) < 1e15 THEN price END AS number
    FROM products
    UNION ALL
    SELECT DISTINCT 'reseller', reseller_id::VARCHAR, delivered_at, reseller_name, NULL,
        CASE WHEN abs(commission_pct) < 1e15 THEN commission_pct END
    FROM resellers
)
SELECT member_kind, member_id, delivered_at, count(*) AS variants, min(number) AS lowest, max(number) AS highest,
    delivered_at = max(delivered_at) OVER (PARTITION BY member_kind, member_id) AS is_current
FROM variants
GROUP BY member_kind, member_id, delivered_at
QUALIFY count(*) > 1
