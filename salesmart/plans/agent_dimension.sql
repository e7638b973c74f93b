-- Each reseller's latest row, and the direct agent.
WITH agents AS (
    SELECT reseller_id, reseller_name, commission_pct FROM (${reseller_deliveries})
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY reseller_id)
    UNION ALL VALUES (0, 'Direct Sales', NULL)
)
SELECT reseller_id AS sales_agent_key, * RENAME (reseller_id AS original_reseller_id) FROM agents
