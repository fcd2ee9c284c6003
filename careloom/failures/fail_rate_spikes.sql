WITH daily AS (
    SELECT
        country_code, registered_at::DATE AS order_date,
        count(*) AS orders, count(*) FILTER (failed) AS failed_orders
    FROM (${distinct_orders})
    WHERE country_code IS NOT NULL
    GROUP BY ALL
),
rated AS (
    SELECT *, failed_orders / orders AS fail_rate, (
        SELECT sum(past.failed_orders) / sum(past.orders)
        FROM daily AS past
        WHERE past.country_code = daily.country_code
            AND daily.order_date - past.order_date BETWEEN 1 AND 28
    ) AS baseline_rate
    FROM daily
)
SELECT
    *,
    (fail_rate - baseline_rate) / nullif(sqrt(baseline_rate * (1 - baseline_rate) / orders), 0)
        AS z,
    (z > 3 AND failed_orders >= 3) IS TRUE AS is_spike
FROM rated
