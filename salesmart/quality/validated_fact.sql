-- The fact rows of the sales that break no rule.
SELECT DISTINCT *
FROM (${fact_rows})
WHERE sales_key IN (SELECT md5(agent_id || '-' || transaction_id) FROM (${judged_sales}) WHERE reasons = '')
