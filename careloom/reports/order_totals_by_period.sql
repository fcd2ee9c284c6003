WITH filed AS (
    SELECT
        order_id, country_code, country.country_name_en AS name,
        registered_at::DATE AS day,
        date_trunc('week', day) AS week, date_trunc('month', day) AS month
    FROM (${distinct_orders})
    WHERE registered_date BETWEEN DATE '2024-06-30' AND DATE '2024-10-28'
)
SELECT DISTINCT
    day AS order_date, country_code AS country_name,
    count(*) OVER (PARTITION BY day) AS o_day,
    count(*) OVER (PARTITION BY week) AS o_week,
    count(*) OVER (PARTITION BY month) AS o_month,
    count(*) OVER (PARTITION BY name, day) AS o_day_c,
    count(*) OVER (PARTITION BY name, week) AS o_week_c,
    count(*) OVER (PARTITION BY name, month) AS o_month_c
FROM filed
