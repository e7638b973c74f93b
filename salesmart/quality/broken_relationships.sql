-- The customers, dates and resellers that fact rows name in vain.
WITH fact AS (${matched_sales}), orphans AS (
    SELECT 'customer' AS relation, customer_key AS missing_value, amount
    FROM fact ANTI JOIN (${customer_dimension}) USING (customer_key)
    UNION ALL
    SELECT 'date', bought_date_key::VARCHAR, amount FROM fact WHERE bought_date_key NOT BETWEEN 20150101 AND 20301230
    UNION ALL
    SELECT 'agent', reseller_id::VARCHAR, amount FROM fact WHERE sales_agent_key IS NULL
)
SELECT relation, missing_value, count(*) AS row_count, coalesce(sum(amount), 0) AS revenue FROM orphans GROUP BY ALL
