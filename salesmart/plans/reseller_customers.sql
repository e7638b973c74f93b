-- One customer per reseller and email, with the smallest of each detail.
SELECT md5(reseller_id || '-' || coalesce(r.customer_email, ${null_field})) AS customer_key,
    min(COLUMNS('^customer_')),
    CASE WHEN reseller_id IN (SELECT reseller_id FROM resellers) THEN reseller_id END AS sales_agent_key,
    min(loaded_timestamp) AS first_seen, max(loaded_timestamp) AS last_seen
FROM (${reseller_rows}) r
GROUP BY reseller_id, r.customer_email
