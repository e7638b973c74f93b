-- The current sales with the rules that each breaks.
SELECT *, concat_ws(',',
    CASE WHEN in_calendar IS NOT TRUE THEN 'date' END,
    CASE WHEN qty IS NULL THEN 'qty' END,
    CASE WHEN (amount > 0) IS NOT TRUE THEN 'amount' END,
    CASE WHEN product_matches IS DISTINCT FROM 1 THEN 'product' END,
    CASE WHEN product_matches = 1 AND geography_key IS NULL THEN 'city' END,
    CASE WHEN channel_matches IS DISTINCT FROM 1 THEN 'channel' END,
    CASE WHEN feed != 'direct' AND commission_pct IS NULL THEN 'agent' END,
    CASE WHEN count(*) OVER (PARTITION BY agent_id, transaction_id) > 1 THEN 'key' END) AS reasons
FROM (${described_sales})
