-- Each sale with the list price of its day.
WITH sales AS (
    SELECT *, timezone('UTC', (bought_date + 1)::TIMESTAMP) AS day_end
    FROM (${described_sales}) WHERE bought_date IS NOT NULL AND product_id IS NOT NULL
)
SELECT feed, agent_id, transaction_id, s.product_id, p.money_price AS list_price, s.money_price AS current_price,
    (qty * p.money_price::DECIMAL(28, 3) - amount)::DECIMAL(38, 3) AS discount
FROM sales s
ASOF LEFT JOIN (${product_deliveries}) p ON p.product_id = s.product_id AND day_end > p.delivered_at
