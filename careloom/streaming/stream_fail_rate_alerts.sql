SELECT
    date_trunc('hour', registered_at_utc) - to_hours(hours_back) AS window_start, country_code,
    count(*) AS orders,
    count(*) FILTER (failed) AS failed_orders,
    failed_orders / count(*) AS fail_rate,
    failed_orders >= 3 AND 5 * failed_orders >= count(*) AS is_alert
FROM (SELECT *, unnest([0, 1, 2]) AS hours_back FROM (${distinct_orders}))
GROUP BY 1, 2
