-- The fact table after a first load.
SELECT * EXCLUDE (feed, reseller_id, amount, money_price, product, date_text, loaded_timestamp)
FROM (${matched_sales})
