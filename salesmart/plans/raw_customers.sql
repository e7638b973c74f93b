-- The direct customer feed in the raw layer.
SELECT * EXCLUDE (delivered_at), delivered_at AS loaded_timestamp FROM direct_customers
