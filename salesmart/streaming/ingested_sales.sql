-- Every delivered sales row, once.
SELECT * RENAME (delivered_at AS loaded_timestamp) FROM (${delivered_sales})
