-- Bad and late rows per feed over a week that slides by the day.
WITH judged AS (
    SELECT feed, timezone('UTC', delivered_at)::DATE AS delivered_on, unnest(range(7))::INT AS back,
        bought_date IS NULL AS bad_date, (unrounded_amount > 0) IS NOT TRUE AS bad_amount,
        delivered_on - bought_date > 7 AS late
    FROM (${sale_versions})
)
SELECT feed, timezone('UTC', (delivered_on - back)::TIMESTAMP) AS period_start, count(*) AS row_count,
    count(*) FILTER (bad_date) AS bad_dates, count(*) FILTER (bad_amount) AS bad_amounts,
    count(*) FILTER (bad_date OR bad_amount) AS bad_rows, count(*) FILTER (late) AS late_rows,
    bad_rows * 100 > row_count AS alert
FROM judged
GROUP BY feed, period_start
