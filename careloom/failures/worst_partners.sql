WITH partners AS (
    SELECT
        date_trunc('month', registered_at)::DATE AS month, country_code, restaurant_id,
        count(*) AS orders, count(*) FILTER (failed) AS failed_orders
    FROM (${distinct_orders})
    WHERE restaurant_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    month, country_code,
    row_number() OVER (market ORDER BY failed_orders DESC, orders, restaurant_id)::INT AS position,
    restaurant_id, orders, failed_orders,
    failed_orders / orders AS fail_rate,
    failed_orders / sum(failed_orders) OVER market AS failed_share,
    EXISTS (FROM dim_partner WHERE partner_id = restaurant_id AND dim_partner.is_darkstore)
        AS is_darkstore
FROM partners
WHERE failed_orders > 0
WINDOW market AS (PARTITION BY month, country_code)
QUALIFY position <= 10
