WITH given AS (
    SELECT
        *,
        response_id IS NOT NULL AND survey_type = 'After Contact' AS ac,
        response_id IS NOT NULL AND survey_type = 'Self Service' AS ssf
    FROM csat_responses
    WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-11-10' AND DATE '2024-11-27'
)
SELECT DISTINCT
    created_date, session_id, response_id, right(global_entity_id, 2) AS country, survey_type, csat,
    l1 AS ccr1, l2 AS ccr2, l3 AS ccr3, qneutral AS atributo, qcomment AS comment,
    string_split(qneutral, ',') AS atributo_individual,
    ((ac AND csat < 6) IS TRUE)::BIGINT AS csat_response_ac,
    ((ssf AND csat < 6) IS TRUE)::BIGINT AS csat_response_ssf,
    ((ac AND csat > 3) IS TRUE)::BIGINT AS csat_positive_response_ac,
    ((ssf AND csat > 3) IS TRUE)::BIGINT AS csat_positive_response_ssf
FROM given
LEFT JOIN (${customer_reasons}) ON code = global_ccr_code
