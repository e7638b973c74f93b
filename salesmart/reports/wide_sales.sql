-- Each current sale with the attributes of all dimensions.
SELECT feed, agent_id, transaction_id, reseller_name, channel_name, product_name, city_name, country_name, region_name,
    customer_last_name, customer_country, CASE WHEN in_calendar THEN bought_date END AS date_value,
    strftime(date_value, '%G%V')::BIGINT AS week_key, strftime(date_value, '%A') AS day_name, qty, amount
FROM (${described_sales}) LEFT JOIN (${customer_dimension}) USING (customer_key)
