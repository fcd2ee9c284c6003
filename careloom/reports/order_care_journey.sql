WITH activity AS (
    SELECT order_id, session_id, created_at AS asked_at FROM (${customer_sessions})
    UNION ALL BY NAME
    SELECT order_id, contact_id, creation_timestamp AS asked_at FROM (${care_contacts})
    UNION ALL BY NAME
    SELECT order_id, response_id, csat FROM csat_responses WHERE stakeholder = 'Customer'
)
SELECT
    placed.order_id, registered_at::DATE AS order_date, failed,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT contact_id) AS contacts,
    count(DISTINCT response_id) AS responses,
    min(asked_at) AS first_help_at,
    min(csat) FILTER (csat < 6) AS lowest_csat,
    CASE
        WHEN contacts >= 2 THEN 'repeat_contact'
        WHEN contacts = 1 THEN 'contact'
        WHEN sessions >= 1 THEN 'self_service'
        ELSE 'none'
    END AS journey
FROM (${distinct_orders}) AS placed
LEFT JOIN activity ON activity.order_id = placed.order_id::VARCHAR
GROUP BY 1, 2, 3
