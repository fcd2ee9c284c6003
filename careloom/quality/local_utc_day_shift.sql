WITH order_days AS (
    SELECT DISTINCT
        order_id, country_code, registered_at, registered_at_utc, registered_date,
        unnest([registered_at::DATE, registered_at_utc::DATE, registered_date]) AS report_date
    FROM (${distinct_orders})
)
SELECT
    country_code, report_date,
    count(*) FILTER (registered_at::DATE = report_date) AS local_orders,
    count(*) FILTER (registered_at_utc::DATE = report_date) AS utc_orders,
    count(*) FILTER (registered_date = report_date) AS filed_orders,
    count(*) FILTER (
        registered_at_utc::DATE = report_date AND abs(registered_date - report_date) > 1
    ) AS beyond_padding
FROM order_days
GROUP BY ALL
