-- The fact table after a snapshot of the feeds before 2024, then one of all rows.
WITH first_run AS (
    WITH cutoff AS (SELECT TIMESTAMPTZ '2024-01-01 00:00:00+00'), ${feeds_before_cutoff} FROM (${fact_rows})
), second_run AS (${fact_rows})
FROM second_run
UNION ALL
FROM first_run ANTI JOIN second_run USING (sales_key)
