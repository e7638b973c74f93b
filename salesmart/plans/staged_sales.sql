-- The three staging tables as one.
SELECT * EXCLUDE (sales_key, sales_agent_key, feed, amount, money_price, product, date_text)
FROM (${matched_sales})
