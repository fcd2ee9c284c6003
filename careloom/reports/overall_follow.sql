WITH help_requests AS (
    SELECT
        *,
        if(order_id IS NULL, 'Non order related', 'Order related') AS order_related,
        if(ccr1 = 'Live Order Process', 'Live Contact', 'Non Live Contact') AS live_contact
    FROM ((${session_level}) UNION ALL BY NAME (${contact_performance}))
),
blocks AS (
    SELECT
        registered_at_utc::DATE AS created_date, country.country_code AS country_name,
        vertical, delivery_type, isdmart, 'Order related' AS order_related,
        'NULL' AS live_contact, 'NULL' AS ccr1, 'NULL' AS ccr2, 'NULL' AS ccr3,
        count(*) AS orders
    FROM (${order_traits})
    WHERE registered_at_utc::DATE BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT
        created_date, country_name, vertical, delivery_type, isdmart, order_related, live_contact,
        ccr1, ccr2, ccr3, session_id IS NULL AS is_contact,
        nullif(count(DISTINCT session_id), 0) AS sessions,
        nullif(count(DISTINCT contact_id), 0) AS contacts,
        sum(csat_trigger)::BIGINT AS csat_triggered_ssf,
        sum(frc_base)::BIGINT AS fcr_contacts,
        sum(is_fcr)::BIGINT AS fcr,
        sum(recontact)::BIGINT AS recontact
    FROM help_requests
    GROUP BY ALL
    UNION ALL BY NAME
    (${survey_daily_scores})
)
SELECT
    created_date, country_name, vertical, delivery_type, isdmart, order_related, live_contact,
    ccr1, ccr2, ccr3, orders, sessions, contacts, COLUMNS('^csat_.*response'),
    csat_triggered_ssf, fcr_contacts, fcr, recontact
FROM blocks
