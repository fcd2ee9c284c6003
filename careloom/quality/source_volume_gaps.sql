WITH daily AS (
    SELECT source, filed_date, count(*) AS row_count
    FROM (
        SELECT 'fact_orders', registered_date FROM fact_orders
        UNION ALL SELECT 'fail_rate_order_level', registered_date FROM fail_rate_order_level
        UNION ALL SELECT 'delivery_notification_command', event_timestamp::DATE
            FROM delivery_notification_command
        UNION ALL SELECT 'hc_sessions', created_date FROM hc_sessions
        UNION ALL SELECT 'fact_helpcenter_sessions_level', created_date
            FROM fact_helpcenter_sessions_level
        UNION ALL SELECT 'hc_navigation_steps', created_date FROM hc_navigation_steps
        UNION ALL SELECT 'all_contacts', created_date FROM all_contacts
        UNION ALL SELECT 'ops_contacts', created_date_mvd FROM ops_contacts
        UNION ALL SELECT 'first_contact_resolution', partition_date FROM first_contact_resolution
        UNION ALL SELECT 'csat_responses', created_date FROM csat_responses
    ) AS filed(source, filed_date)
    GROUP BY ALL
),
days AS (
    SELECT source, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS filed_date
    FROM (SELECT source, min(filed_date) AS first_day FROM daily GROUP BY source),
        (SELECT max(filed_date) AS last_day FROM daily)
)
SELECT
    days.source, days.filed_date,
    coalesce(any_value(own.row_count), 0) AS rows_filed,
    list_avg(arg_max(earlier.row_count, earlier.filed_date, 4)) AS usual,
    coalesce(rows_filed < least(usual / 2, usual - 4 * sqrt(usual)), false) AS is_gap
FROM days
LEFT JOIN daily AS own USING (source, filed_date)
LEFT JOIN daily AS earlier
    ON earlier.source = days.source AND earlier.filed_date < days.filed_date
        AND isodow(earlier.filed_date) = isodow(days.filed_date)
GROUP BY 1, 2
