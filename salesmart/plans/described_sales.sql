-- The current sales with their product, city, channel and agent.
WITH p AS (
    SELECT *, count(*) OVER same AS product_matches FROM (${products_by_mention})
    WINDOW same AS (PARTITION BY by_id, mention) QUALIFY product_id = min(product_id) OVER same
), c AS (
    SELECT *, count(*) OVER same AS channel_matches FROM (${channels_by_mention})
    WINDOW same AS (PARTITION BY by_id, mention) QUALIFY channel_id = min(channel_id) OVER same
)
SELECT s.*, product_id, p.name AS product_name, price, money_price, product_matches, geography_key,
    cityname AS city_name, countryname AS country_name, regionname AS region_name,
    channel_id, channel_name, channel_matches, sales_agent_key, reseller_name, commission_pct
FROM (${current_sales}) s
LEFT JOIN p ON p.by_id = (feed = 'direct') AND p.mention = s.product
LEFT JOIN c ON c.by_id = (feed = 'direct') AND c.mention = s.channel
LEFT JOIN geo_cities g ON g.id = geography_key
LEFT JOIN (${agent_dimension}) a ON a.original_reseller_id = agent_id
