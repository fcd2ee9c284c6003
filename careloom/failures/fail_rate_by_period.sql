SELECT
    grain, date_trunc(grain, registered_at)::DATE AS period_start, country_code,
    count(*) AS orders,
    count(*) FILTER (failed) AS failed_orders,
    failed_orders / count(*) AS fail_rate,
    failed_orders / sum(count(*)) OVER (PARTITION BY grain, period_start) AS contribution
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM (${distinct_orders}))
GROUP BY 1, 2, 3
