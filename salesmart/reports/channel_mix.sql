-- Monthly revenue per feed, with a column per channel.
SELECT feed, bought_month,
    coalesce(sum(amount) FILTER (channel_name = 'in-store'), 0) AS in_store,
    coalesce(sum(amount) FILTER (channel_name = 'web'), 0) AS web,
    coalesce(sum(amount) FILTER (channel_name = 'mobile app'), 0) AS mobile_app,
    coalesce(sum(amount), 0) - in_store - web - mobile_app AS other,
    (web + mobile_app)::DOUBLE / nullif(sum(amount), 0)::DOUBLE AS online_share
FROM (${described_sales})
WHERE bought_month IS NOT NULL
GROUP BY feed, bought_month
