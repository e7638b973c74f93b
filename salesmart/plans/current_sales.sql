-- Each sale once, in its latest version.
FROM (${sale_versions})
QUALIFY row_number() OVER (PARTITION BY feed, agent_id, transaction_id ORDER BY delivered_at DESC) = 1
