WITH every_row(table_name, key, day, whole) AS (
    SELECT 'fact_orders', order_id::VARCHAR, registered_date, to_json(t) FROM fact_orders AS t
    UNION ALL SELECT 'dim_partner', partner_id::VARCHAR, NULL, to_json(t) FROM dim_partner AS t
    UNION ALL SELECT 'fail_rate_order_level', order_id, registered_date, to_json(t)
        FROM fail_rate_order_level AS t
    UNION ALL SELECT 'delivery_notification_command', content.order_id, event_timestamp::DATE,
        to_json(t) FROM delivery_notification_command AS t
    UNION ALL SELECT 'global_contact_reasons', global_cr_code, NULL, to_json(t)
        FROM global_contact_reasons AS t
    UNION ALL SELECT 'hc_sessions', session_id, created_date, to_json(t) FROM hc_sessions AS t
    UNION ALL SELECT 'fact_helpcenter_sessions_level', session_id, created_date, to_json(t)
        FROM fact_helpcenter_sessions_level AS t
    UNION ALL SELECT 'hc_navigation_steps', session_id, created_date, to_json(t)
        FROM hc_navigation_steps AS t
    UNION ALL SELECT 'all_contacts', contact_id, created_date, to_json(t) FROM all_contacts AS t
    UNION ALL SELECT 'ops_contacts', contact_id, created_date_mvd, to_json(t) FROM ops_contacts AS t
    UNION ALL SELECT 'first_contact_resolution', ticket_id, partition_date, to_json(t)
        FROM first_contact_resolution AS t
    UNION ALL SELECT 'csat_responses', response_id, created_date, to_json(t)
        FROM csat_responses AS t
),
source_tables AS (
    SELECT unnest([
        'fact_orders', 'dim_partner', 'fail_rate_order_level', 'delivery_notification_command',
        'global_contact_reasons', 'hc_sessions', 'fact_helpcenter_sessions_level',
        'hc_navigation_steps', 'all_contacts', 'ops_contacts', 'first_contact_resolution',
        'csat_responses']) AS table_name
)
SELECT
    table_name,
    count(whole) AS row_count,
    count(whole) - count(DISTINCT whole) AS repeated_rows,
    count(whole) - count(key) AS null_keys,
    count(DISTINCT key) FILTER (holders > 1) AS repeated_keys,
    min(day) AS first_date,
    max(day) AS last_date
FROM source_tables
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, key) AS holders FROM every_row)
    USING (table_name)
GROUP BY table_name
