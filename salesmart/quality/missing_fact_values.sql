-- The fact rows that lack a required value.
WITH judged AS (
    SELECT *, list_where(
        ['bought_date_key', 'channel_key', 'customer_key', 'geography_key', 'product_key', 'qty', 'sales_key',
            'total_amount'],
        [bought_date_key IS NULL, channel_key IS NULL, customer_key IS NULL, geography_key IS NULL,
            product_key IS NULL, qty IS NULL, sales_key IS NULL, total_amount IS NULL]) AS gaps
    FROM (${fact_rows})
)
SELECT sales_key, sales_agent_key, transaction_id, array_to_string(gaps, ',') AS missing,
    len(gaps)::INT AS missing_count
FROM judged
WHERE len(gaps) > 0
