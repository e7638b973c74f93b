-- The current sales that break a rule.
SELECT feed, agent_id, transaction_id, reasons, date_text, delivered_at FROM (${judged_sales}) WHERE reasons != ''
