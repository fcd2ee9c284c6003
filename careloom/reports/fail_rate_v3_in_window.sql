-- The current fail-rate table for the `days` that the including statement lists.
SELECT * EXCLUDE (order_id), count(DISTINCT order_id) AS total_orders
FROM (${orders_with_latest_records})
GROUP BY ALL
