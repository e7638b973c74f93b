-- The fact table after loading the deliveries before 2024, before July 2024, then the rest.
WITH first_run AS (
    WITH cutoff AS (SELECT TIMESTAMPTZ '2024-01-01 00:00:00+00'), ${feeds_before_cutoff} FROM (${matched_sales})
), second_run AS (
    WITH cutoff AS (SELECT TIMESTAMPTZ '2024-07-01 00:00:00+00'), ${feeds_before_cutoff} FROM (${matched_sales})
), staged AS (
    SELECT *, 1 AS run FROM first_run
    UNION ALL
    SELECT *, 2 FROM second_run WHERE loaded_timestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    UNION ALL
    SELECT *, 3 FROM (${matched_sales}) WHERE loaded_timestamp >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
), runs(run, moment) AS (
    VALUES (1, TIMESTAMPTZ '2024-01-01 00:00:00+00'), (2, TIMESTAMPTZ '2024-07-01 00:00:00+00'),
        (3, TIMESTAMPTZ 'infinity')
)
FROM (${fact_after_runs})
