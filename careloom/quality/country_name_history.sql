WITH named AS (
    SELECT
        country_code, country.country_name_en AS full_name, registered_at::DATE AS order_date,
        count(DISTINCT [country.country_name_en]) OVER (PARTITION BY country_code, order_date)
            AS names
    FROM (${distinct_orders})
    WHERE country_code IS NOT NULL
)
SELECT
    country_code, full_name,
    min(order_date) AS first_date, max(order_date) AS last_date, count(*) AS orders,
    count(DISTINCT order_date) FILTER (names > 1) AS shared_days
FROM named
GROUP BY ALL
