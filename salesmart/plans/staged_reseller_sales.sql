-- Matched sales in the names and types of the reseller staging tables.
SELECT * EXCLUDE (sales_key, sales_agent_key, total_amount, product_price)
    RENAME (amount AS total_amount, money_price AS product_price, qty AS quantity, product AS product_name,
        date_text AS created_date)
FROM (${matched_sales})
