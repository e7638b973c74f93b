-- The 25 sales with the smallest hash in each agent's quarter.
SELECT feed, agent_id, transaction_id, (year(bought_date) * 10 + quarter(bought_date))::INT AS quarter_key, amount,
    count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 25) AS weight
FROM (${current_sales})
WINDOW stratum AS (PARTITION BY agent_id, quarter_key)
QUALIFY row_number() OVER (
    stratum ORDER BY md5(concat_ws('-', feed, agent_id, transaction_id)), feed, transaction_id
) <= 25
