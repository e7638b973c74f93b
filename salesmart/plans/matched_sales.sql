-- Each row of a sale's latest delivery, once per matching product and channel, with all fact columns.
WITH latest AS (
    FROM (${sale_versions})
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY feed, agent_id, transaction_id)
)
SELECT md5(coalesce(sales_agent_key::VARCHAR, ${null_field}) || '-' || transaction_id) AS sales_key,
    customer_key, transaction_id, md5(product_id) AS product_key, channel_id AS channel_key, bought_date_key,
    geography_key, sales_agent_key, if(feed = 'direct', unrounded_amount, amount::DOUBLE) AS total_amount, qty,
    commission_pct AS commissionpct, commission_pct * amount::DOUBLE AS commissionpaid,
    if(feed = 'direct', price, money_price::DOUBLE) AS product_price,
    feed, agent_id AS reseller_id, amount, money_price, s.product, date_text, delivered_at AS loaded_timestamp
FROM latest s
LEFT JOIN (${products_by_mention}) p ON p.by_id = (feed = 'direct') AND p.mention = s.product
LEFT JOIN (${channels_by_mention}) c ON c.by_id = (feed = 'direct') AND c.mention = s.channel
LEFT JOIN (${agent_dimension}) a ON a.original_reseller_id = agent_id
