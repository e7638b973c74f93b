-- The calendar and every day with a current sale, described through format codes and date arithmetic.
WITH days AS (
    SELECT date_value AS d FROM (${calendar_days})
    UNION
    SELECT bought_date FROM (${current_sales}) WHERE bought_date IS NOT NULL
), parts AS (
    SELECT d, strftime(d, '%Y')::INT AS y, strftime(d, '%m')::BIGINT AS m, strftime(d, '%d')::BIGINT AS dom,
        strftime(d, '%u')::INT AS iso_day, strftime(d, '%V')::BIGINT AS iso_week, (m + 2) // 3 AS q,
        make_date(y, m, 1) AS month_start, make_date(y, q * 3 - 2, 1) AS quarter_start
    FROM days
)
SELECT (y * 10000 + m * 100 + dom)::INT AS date_key, d AS date_value, strftime(d, '%j')::BIGINT AS day_of_year,
    isoyear(d) * 100 + iso_week AS week_key, iso_week AS week_of_year, iso_day::BIGINT % 7 AS day_of_week,
    iso_day::BIGINT AS iso_day_of_week, strftime(d, '%A') AS day_name,
    d - (iso_day - 1) AS first_day_of_week, d + (7 - iso_day) AS last_day_of_week,
    printf('%04d%02d', y, m) AS month_key, m AS month_of_year, dom AS day_of_month,
    strftime(d, '%b') AS month_name_short, strftime(d, '%B') AS month_name,
    month_start AS first_day_of_month, (month_start + INTERVAL 1 MONTH)::DATE - 1 AS last_day_of_month,
    (y * 10 + q)::INT AS quarter_key, q AS quarter_of_year, (d - quarter_start + 1)::INT AS day_of_quarter,
    printf('Q%d', q) AS quarter_desc_short, printf('Quarter %d', q) AS quarter_desc,
    quarter_start AS first_day_of_quarter, (quarter_start + INTERVAL 3 MONTH)::DATE - 1 AS last_day_of_quarter,
    y AS year_key, make_date(y, 1, 1) AS first_day_of_year, make_date(y, 12, 31) AS last_day_of_year,
    (dom + 6) // 7 AS ordinal_weekday_of_month
FROM parts
