-- Each current sale with its keys and commission.
SELECT feed, agent_id, transaction_id, md5(product_id) AS product_key, geography_key, channel_id AS channel_key,
    bought_date_key, qty, amount, commission_pct * amount AS commissionpaid, delivered_at AS loaded_timestamp
FROM (${described_sales})
