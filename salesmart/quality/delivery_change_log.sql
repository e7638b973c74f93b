-- What each delivery inserts, changes and repeats.
WITH delivered AS (
    SELECT 'direct' AS feed, 0 AS agent_id, transaction_id, delivered_at,
        to_json(struct_update(s, delivered_at := NULL))::VARCHAR AS content
    FROM direct_sales s
    UNION ALL
    SELECT 'type1', reseller_id, transaction_id, delivered_at, to_json(struct_update(s, delivered_at := NULL))::VARCHAR
    FROM reseller_type1_sales s
    UNION ALL
    SELECT 'type2', reseller_id, transaction_id, delivered_at, to_json(struct_update(s, delivered_at := NULL))::VARCHAR
    FROM (SELECT * EXCLUDE (customer), unnest(nested.customer) FROM reseller_type2_sales nested) s
), versions AS (
    SELECT *, lag(content) OVER (PARTITION BY feed, agent_id, transaction_id ORDER BY delivered_at) AS previous
    FROM (SELECT *, count(*) AS copies FROM delivered GROUP BY ALL)
)
SELECT feed, delivered_at, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS copy_rows,
    count(*) FILTER (previous IS NULL) AS inserted, count(*) FILTER (previous != content) AS changed,
    count(*) FILTER (previous = content) AS unchanged
FROM versions
GROUP BY ALL
