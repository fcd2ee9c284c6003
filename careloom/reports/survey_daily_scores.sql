WITH labelled AS (
    SELECT
        responses.created_date, right(global_entity_id, 2) AS country_name,
        visits.vertical, visits.delivery_type, traits.isdmart,
        if(visits.order_id IS NULL, 'Non order related', 'Order related') AS order_related,
        if(l1 = 'Live Order Process', 'Live Contact', 'Non Live Contact') AS live_contact,
        coalesce(l1, 'NULL') AS ccr1, coalesce(l2, 'NULL') AS ccr2, coalesce(l3, 'NULL') AS ccr3,
        if(csat < 6, response_id, NULL) AS answered,
        if(csat > 3, response_id, NULL) AS positive,
        survey_type = 'After Contact' AS ac,
        survey_type = 'Self Service' AS ssf
    FROM csat_responses AS responses
    LEFT JOIN (${customer_reasons}) ON code = global_ccr_code
    LEFT JOIN (${session_level}) AS visits USING (session_id)
    LEFT JOIN (${order_traits}) AS traits
        ON responses.order_id = traits.order_id::VARCHAR
        AND registered_at_utc::DATE BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
    WHERE stakeholder = 'Customer'
        AND responses.created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
)
SELECT
    * EXCLUDE (answered, positive, ac, ssf),
    count(DISTINCT positive) AS csat_positive_response_all,
    count(DISTINCT answered) AS csat_response_all,
    count(DISTINCT answered) FILTER (ac) AS csat_response_ac,
    count(DISTINCT answered) FILTER (ssf) AS csat_response_ssf,
    count(DISTINCT positive) FILTER (ac) AS csat_positive_response_ac,
    count(DISTINCT positive) FILTER (ssf) AS csat_positive_response_ssf
FROM labelled
GROUP BY ALL
