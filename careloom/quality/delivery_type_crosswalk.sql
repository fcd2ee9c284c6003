SELECT
    country_code,
    delivery_type AS recorded_type,
    ${derived_delivery_type} AS derived_type,
    count(*) AS orders,
    count(*) / sum(count(*)) OVER (PARTITION BY country_code, delivery_type) AS share
FROM (${distinct_orders})
GROUP BY 1, 2, 3
