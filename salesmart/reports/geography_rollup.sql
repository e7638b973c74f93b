-- Sales per city, country and region, and in total.
WITH places AS (
    SELECT (3 - bit_count(grouping(region_name, country_name, geography_key)))::INT AS level,
        region_name, country_name, geography_key, [region_name, country_name, geography_key::VARCHAR] AS path,
        count(*) AS sale_count, coalesce(sum(qty), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue
    FROM (${described_sales})
    GROUP BY ROLLUP (region_name, country_name, geography_key)
    HAVING sale_count > 0
)
SELECT p.* EXCLUDE (path), p.revenue::DOUBLE / nullif(above.revenue, 0)::DOUBLE AS share_of_parent
FROM places p
LEFT JOIN places above ON above.level = p.level - 1 AND above.path[:above.level] IS NOT DISTINCT
FROM p.path[:p.level - 1]
