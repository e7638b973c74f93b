-- How the fact table matches each dimension after loading the deliveries before July 2024, and after the rest.
WITH first_members AS (
    WITH cutoff AS (SELECT TIMESTAMPTZ '2024-07-01 00:00:00+00'), ${feeds_before_cutoff} FROM (${dimension_members})
), first_fact AS (
    WITH cutoff AS (SELECT TIMESTAMPTZ '2024-07-01 00:00:00+00'), ${feeds_before_cutoff} FROM (${fact_rows})
), members AS (
    SELECT 1 AS run_number, * FROM first_members UNION ALL SELECT 2, * FROM (${dimension_members})
), mentions AS (
    SELECT run_number, total_amount::VARCHAR::DECIMAL(18, 3) AS money,
        unnest(['dim_channel', 'dim_customer', 'dim_date', 'dim_geography', 'dim_product', 'dim_sales_agent'])
            AS dimension_name,
        unnest([channel_key::VARCHAR, customer_key, bought_date_key::VARCHAR, geography_key::VARCHAR, product_key,
            sales_agent_key::VARCHAR]) AS id
    FROM (
        SELECT 1 AS run_number, * FROM first_fact
        UNION ALL BY NAME SELECT 2 AS run_number, * FROM (${fact_after_two_loads})
    )
), paired AS (
    SELECT run_number, dimension_name, members.id AS member, mentions.run_number IS NOT NULL AS is_fact, money
    FROM members FULL JOIN mentions USING (run_number, dimension_name, id)
)
SELECT run_number, dimension_name, count(DISTINCT member) AS member_count,
    count(DISTINCT member) FILTER (is_fact) AS members_used, count(member) FILTER (is_fact) AS matched_rows,
    count(*) FILTER (is_fact AND member IS NULL) AS unmatched_rows,
    coalesce(sum(money) FILTER (member IS NOT NULL), 0) AS matched_revenue
FROM (VALUES (1), (2)) AS runs(run_number)
CROSS JOIN (VALUES ('dim_channel'), ('dim_customer'), ('dim_date'), ('dim_geography'), ('dim_product'),
    ('dim_sales_agent')) AS dimensions(dimension_name)
LEFT JOIN paired USING (run_number, dimension_name)
GROUP BY ALL
