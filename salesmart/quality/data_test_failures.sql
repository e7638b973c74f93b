-- The failures of each data test on the core tables.
WITH channel AS (${channel_dimension}), agent AS (${agent_dimension}), buyer AS (${customer_dimension}),
product AS (${product_dimension}), fact AS (${fact_rows}), unique_columns(table_name, column_name, found) AS (
    SELECT 'dim_channel', 'channel_key', list(channel_key::VARCHAR) FROM channel
    UNION ALL SELECT 'dim_channel', 'channel_name', list(channel_name) FROM channel
    UNION ALL SELECT 'dim_sales_agent', 'sales_agent_key', list(sales_agent_key::VARCHAR) FROM agent
    UNION ALL SELECT 'dim_customer', 'customer_key', list(customer_key) FROM buyer
    UNION ALL SELECT 'dim_geography', 'geography_key', list(geography_key::VARCHAR) FROM (${geography_dimension})
    UNION ALL SELECT 'dim_product', 'product_key', list(product_key) FROM product
    UNION ALL SELECT 'dim_date', 'date_key', list(strftime(date_value, '%Y%m%d')) FROM (${calendar_days})
    UNION ALL SELECT 'dim_date', 'date_value', list(date_value::VARCHAR) FROM (${calendar_days})
    UNION ALL SELECT 'fact_sales', 'sales_key', list(sales_key) FROM fact
), key_tests AS (
    SELECT table_name, column_name,
        (SELECT count(*) FROM unnest(found) f(id) WHERE id IS NULL) AS missing,
        (SELECT count(id) FROM (SELECT id FROM unnest(found) f(id) GROUP BY id HAVING count(*) > 1)) AS repeated
    FROM unique_columns
), missing_in_fact AS (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS(['channel_key', 'bought_date_key', 'customer_key', 'geography_key',
            'product_key', 'qty', 'total_amount']))
        FROM fact
    ) ON COLUMNS(*)
), results(table_name, column_name, test_name, failures) AS (
    SELECT table_name, column_name, 'not_null', missing FROM key_tests
    UNION ALL SELECT table_name, column_name, 'unique', repeated FROM key_tests
    UNION ALL SELECT table_name, column_name, 'grain', least(repeated, 1) FROM key_tests WHERE column_name = 'sales_key'
    UNION ALL SELECT 'fact_sales', name, 'not_null', value FROM missing_in_fact
    UNION ALL SELECT 'dim_customer', 'customer_email', 'not_null', count(*) FROM buyer WHERE customer_email IS NULL
    UNION ALL SELECT 'dim_channel', 'channel_name', 'accepted_values', count(DISTINCT channel_name) FROM channel
        WHERE channel_name NOT IN ('in-store', 'web', 'mobile app')
    UNION ALL SELECT 'dim_product', 'product_price', 'positive', count(*) FROM product WHERE product_price <= 0
    UNION ALL SELECT 'fact_sales', 'total_amount', 'positive', count(*) FROM fact WHERE total_amount <= 0
    UNION ALL SELECT 'dim_sales_agent', 'commission_pct', 'range', count(*) FROM agent
        WHERE commission_pct NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'fact_sales', 'commissionpct', 'null_only_direct', count(*) FROM (${misplaced_commissions})
)
SELECT *, failures = 0 AS passed FROM results
