SELECT
    created_date, right(global_entity_id, 2) AS country_name, survey_type,
    count(DISTINCT response_id) FILTER (csat < 6) AS responses,
    count(DISTINCT response_id) FILTER (csat > 3) AS positive,
    positive / nullif(responses, 0) AS csat_rate
FROM csat_responses
WHERE stakeholder = 'Customer'
GROUP BY 1, 2, 3
