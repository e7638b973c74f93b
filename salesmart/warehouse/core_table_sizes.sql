-- Rows, distinct keys and null cells of each core table. The calendar has no nulls.
WITH cells AS (
    SELECT 'dim_channel' AS table_name, channel_key::VARCHAR AS id, to_json(t) AS content FROM (${channel_dimension}) t
    UNION ALL SELECT 'dim_geography', geography_key, to_json(t) FROM (${geography_dimension}) t
    UNION ALL SELECT 'dim_product', product_key, to_json(t) FROM (${product_dimension}) t
    UNION ALL SELECT 'dim_sales_agent', sales_agent_key, to_json(t) FROM (${agent_dimension}) t
    UNION ALL SELECT 'dim_customer', customer_key, to_json(t) FROM (${customer_dimension}) t
    UNION ALL SELECT 'dim_date', date_value, to_json(t) FROM (${calendar_days}) t
    UNION ALL SELECT 'fact_sales', sales_key, to_json(t) FROM (${fact_rows}) t
), core_tables(table_name) AS (
    VALUES ('dim_channel'), ('dim_geography'), ('dim_product'), ('dim_sales_agent'), ('dim_customer'), ('dim_date'),
        ('fact_sales')
)
SELECT table_name, count(content) AS row_count, count(DISTINCT id) AS key_count,
    coalesce(sum(len([kind FOR kind IN json_type(content, '$.*') IF kind = 'NULL'])), 0)::BIGINT AS null_cells
FROM core_tables LEFT JOIN cells USING (table_name)
GROUP BY table_name
