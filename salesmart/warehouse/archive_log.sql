-- The marks and row counts of four runs that append new deliveries.
WITH runs AS (
    SELECT unnest(['direct', 'type1', 'type2']) AS feed, run_number, moment::TIMESTAMPTZ AS moment
    FROM (VALUES (1, '2023-01-01 00:00:00+00'), (2, '2024-01-01 00:00:00+00'), (3, '2024-01-01 00:00:00+00'),
        (4, 'infinity')) AS cutoffs(run_number, moment)
), stored AS (
    SELECT r.feed, run_number, max(delivered_at) AS mark_after, count(delivered_at) AS rows_stored
    FROM runs r LEFT JOIN (${delivered_sales}) s ON s.feed = r.feed AND delivered_at < moment
    GROUP BY ALL
)
SELECT *, lag(mark_after) OVER in_order AS mark_before,
    rows_stored - lag(rows_stored, 1, 0) OVER in_order AS rows_loaded
FROM stored
WINDOW in_order AS (PARTITION BY feed ORDER BY run_number)
