-- The row that counts for each reseller and delivery.
FROM (SELECT * REPLACE (CASE WHEN abs(commission_pct) < 1e15 THEN commission_pct END AS commission_pct) FROM resellers)
QUALIFY row_number() OVER (PARTITION BY reseller_id, delivered_at ORDER BY reseller_name, commission_pct) = 1
