WITH visits AS (
    SELECT * REPLACE (created_at::DATE AS created_date)
    FROM hc_sessions
    WHERE stakeholder = 'Customer'
        AND created_date BETWEEN DATE '2024-06-30' AND DATE '2025-01-28'
        AND created_at::DATE BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
),
facts AS (
    SELECT * EXCLUDE (created_date)
    FROM fact_helpcenter_sessions_level
    WHERE created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
)
SELECT
    session_id, created_date, right(global_entity_id, 2) AS country_name,
    coalesce(l1, 'NULL') AS ccr1, coalesce(l2, 'NULL') AS ccr2, coalesce(l3, 'NULL') AS ccr3,
    device_type, first_order_status, last_order_status, time_between_order_and_session_sec,
    COLUMNS('^session_(type|segmentation|experience)'),
    visits.order_id, first_contact_id, csat_trigger, template,
    traits.order_id AS oorder, vertical, delivery_type, order_status, isdmart
FROM visits
LEFT JOIN facts USING (session_id)
LEFT JOIN (${customer_reasons}) ON code = last_leaf_ccr
LEFT JOIN (${order_traits}) AS traits ON visits.order_id = traits.order_id::VARCHAR
