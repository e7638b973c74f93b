-- The three products most often bought directly after each.
WITH steps AS (
    SELECT customer_key, product_id,
        lead(product_id) OVER (PARTITION BY agent_id, buyer ORDER BY bought_date, feed, transaction_id)
            AS next_product_id
    FROM (${described_sales}) WHERE identified AND bought_date IS NOT NULL AND product_id IS NOT NULL
), counted AS (
    SELECT product_id, next_product_id, count(DISTINCT customer_key) AS buyers
    FROM steps WHERE product_id != next_product_id GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY product_id ORDER BY buyers DESC, next_product_id))::INT AS rank
FROM counted
QUALIFY rank <= 3
