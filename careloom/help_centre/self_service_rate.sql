WITH labelled AS (
    SELECT DISTINCT
        session_id, date_trunc('month', created_at)::DATE AS month,
        coalesce(l1, 'NULL') AS ccr1, coalesce(l2, 'NULL') AS ccr2,
        first_contact_id,
        EXISTS (
            FROM (${care_contact_rows}) AS later
            WHERE later.order_id = visits.order_id AND later.order_id NOT IN ('', '0')
                AND creation_timestamp BETWEEN created_at AND created_at + INTERVAL 24 HOUR
        ) AS wrote_in
    FROM (${customer_sessions}) AS visits
    LEFT JOIN (${customer_reasons}) ON code = last_leaf_ccr
)
SELECT
    month, ccr1, ccr2,
    count(*) AS sessions,
    count(first_contact_id) AS escalated,
    count(*) FILTER (first_contact_id IS NULL AND wrote_in) AS came_back,
    (sessions - escalated - came_back) / sessions AS self_service_rate
FROM labelled
GROUP BY 1, 2, 3
