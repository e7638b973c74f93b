-- The fact rows of listed resellers without a rate, and of direct sales with one.
FROM (${fact_rows})
WHERE sales_agent_key IS NOT NULL AND if(sales_agent_key = 0, commissionpct IS NOT NULL, commissionpct IS NULL)
