-- The names that several members share, and who looks them up.
WITH sales AS (FROM (${current_sales}) WHERE feed != 'direct'), items AS (${current_products}), members AS (
    SELECT 'product' AS lookup_name, name FROM items
    UNION ALL SELECT 'channel', channel_name FROM channels
    UNION ALL SELECT 'city', cityname FROM geo_cities
), askers AS (
    SELECT 'product' AS lookup_name, product AS name FROM sales
    UNION ALL SELECT 'channel', channel FROM sales
    UNION ALL SELECT 'city', city FROM items
), shared AS (
    SELECT *, count(name) AS member_count FROM members GROUP BY ALL HAVING member_count > 1
)
SELECT s.*, count(a.name) AS affected, affected * (member_count - 1) AS surplus_rows
FROM shared s LEFT JOIN askers a ON a.lookup_name = s.lookup_name AND a.name = s.name
GROUP BY s.lookup_name, s.name, member_count
