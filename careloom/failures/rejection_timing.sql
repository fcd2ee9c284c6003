SELECT
    date_trunc('month', registered_at)::DATE AS month,
    rider_stage AS rider_status_at_reject,
    if(order_status <> 'REJECTED', NULL, band) AS created_to_reject_bk,
    count(DISTINCT order_number) AS orders
FROM fact_orders
JOIN (${labelled_rejections}) ON order_number = fact_orders.order_id
GROUP BY ALL
