-- Every delivered row with its readable date and quantity, and its amount as money.
SELECT * EXCLUDE (qty, amount),
    CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_text >= '0001'
        THEN try_cast(date_text AS DATE) END AS bought_date,
    (year(bought_date) * 100 + month(bought_date))::INT AS bought_month,
    (bought_month * 100 + day(bought_date))::INT AS bought_date_key,
    bought_date BETWEEN DATE '2015-01-01' AND DATE '2030-12-30' AS in_calendar,
    try_cast(d.qty AS INT) AS qty,
    CASE WHEN abs(d.amount) < 1e15 THEN d.amount END AS unrounded_amount,
    unrounded_amount::VARCHAR::DECIMAL(18, 3) AS amount,
    buyer IS NOT NULL AND (feed = 'direct' OR contains(buyer, '@')) AS identified,
    md5(agent_id || '-' || coalesce(buyer, ${null_field})) AS customer_key
FROM (${delivered_sales}) d
