-- Given what each of the `runs` newly `staged`: each run keys all of staging with the resellers it knows,
-- and every key ends with the rows of the last run that had it.
WITH staging_by_run AS (
    SELECT s.* EXCLUDE (run, sales_key, sales_agent_key), r.run,
        CASE WHEN s.reseller_id = 0 OR listed_at < moment THEN s.reseller_id END AS sales_agent_key
    FROM staged s
    JOIN runs r ON s.run <= r.run
    LEFT JOIN (SELECT reseller_id, min(delivered_at) AS listed_at FROM resellers GROUP BY ALL) l USING (reseller_id)
    QUALIFY s.run = max(s.run) OVER (PARTITION BY r.run, feed, s.reseller_id, transaction_id)
), keyed AS (
    SELECT md5(coalesce(sales_agent_key::VARCHAR, ${null_field}) || '-' || transaction_id) AS sales_key, *
    FROM staging_by_run
)
SELECT * EXCLUDE (run, feed, reseller_id, amount, money_price, product, date_text, loaded_timestamp)
FROM keyed
QUALIFY run = max(run) OVER (PARTITION BY sales_key)
