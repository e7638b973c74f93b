-- The fact keys whose rows differ between three incremental loads and a rebuild.
WITH incremental AS (SELECT sales_key, list(f ORDER BY f) AS found FROM (${fact_after_three_loads}) f GROUP BY ALL),
refreshed AS (
    SELECT sales_key, list(f ORDER BY f) AS found
    FROM ((FROM (${fact_after_three_loads}) WHERE false) UNION ALL BY NAME FROM (${fact_rows})) f
    GROUP BY ALL
)
SELECT sales_key, if(r.found IS NULL, 'removed', 'changed') AS change,
    len(i.found) AS rows_before, coalesce(len(r.found), 0) AS rows_after
FROM incremental i LEFT JOIN refreshed r USING (sales_key)
WHERE i.found IS DISTINCT FROM r.found
