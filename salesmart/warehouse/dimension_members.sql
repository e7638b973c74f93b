-- The key of every member of every dimension, as text.
SELECT 'dim_channel' AS dimension_name, channel_key::VARCHAR AS id FROM (${channel_dimension})
UNION ALL SELECT 'dim_geography', geography_key FROM (${geography_dimension})
UNION ALL SELECT 'dim_product', product_key FROM (${product_dimension})
UNION ALL SELECT 'dim_sales_agent', sales_agent_key FROM (${agent_dimension})
UNION ALL SELECT 'dim_customer', customer_key FROM (${customer_dimension})
UNION ALL SELECT 'dim_date', strftime(date_value, '%Y%m%d') FROM (${calendar_days})
