-- Units and revenue in the 28 days before and from each price change.
WITH changes AS (
    SELECT product_id, delivered_at AS changed_at, money_price AS new_price,
        lag(money_price) OVER (PARTITION BY product_id ORDER BY delivered_at) AS old_price
    FROM (${product_deliveries})
    QUALIFY old_price != new_price
), around AS (
    SELECT c.*, qty, amount, bought_date - timezone('UTC', changed_at)::DATE AS days
    FROM changes c LEFT JOIN (${described_sales}) USING (product_id)
)
SELECT product_id, changed_at, old_price, new_price,
    coalesce(sum(qty) FILTER (days BETWEEN -28 AND -1), 0)::BIGINT AS units_before,
    coalesce(sum(qty) FILTER (days BETWEEN 0 AND 27), 0)::BIGINT AS units_after,
    coalesce(sum(amount) FILTER (days BETWEEN -28 AND -1), 0) AS revenue_before,
    coalesce(sum(amount) FILTER (days BETWEEN 0 AND 27), 0) AS revenue_after
FROM around
GROUP BY ALL
