WITH days AS (
    SELECT unnest(generate_series(DATE '2024-07-01', DATE '2024-10-27', INTERVAL 1 DAY))::DATE
),
both_tables AS (
    SELECT 2 AS version, * FROM (${fail_rate_v2})
    UNION ALL BY NAME
    SELECT 3 AS version, * FROM (${fail_rate_v3_in_window})
)
SELECT
    order_date, country_name,
    sum(if(version = 2, total_orders, 0))::BIGINT AS v2_orders,
    sum(if(version = 2, fail_order, 0))::BIGINT AS v2_failed,
    sum(if(version = 3, total_orders, 0))::BIGINT AS v3_orders,
    sum(if(version = 3 AND order_status = 'REJECTED', total_orders, 0))::BIGINT AS v3_failed,
    v2_orders - v3_orders AS orders_gap,
    v2_failed - v3_failed AS failed_gap,
    orders_gap = 0 AND failed_gap = 0 AS agrees
FROM both_tables
GROUP BY order_date, country_name
