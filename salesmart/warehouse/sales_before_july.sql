-- The current sales as they stood before July 2024.
WITH cutoff AS (SELECT TIMESTAMPTZ '2024-07-01 00:00:00+00'), ${feeds_before_cutoff} FROM (${current_sales})
