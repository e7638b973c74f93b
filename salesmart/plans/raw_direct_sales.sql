-- The direct sales feed in the raw layer.
SELECT * EXCLUDE (delivered_at) REPLACE (try_cast(qty AS INT) AS qty), delivered_at AS loaded_timestamp
FROM direct_sales
