WITH answers AS (FROM (${scored_responses}) WHERE survey_type = 'Self Service')
SELECT
    date_trunc('month', created_at)::DATE AS month, template,
    count(DISTINCT session_id) AS triggered,
    count(DISTINCT session_id) FILTER (response_id IS NOT NULL) AS answered,
    count(DISTINCT session_id) FILTER (csat > 3) AS positive,
    answered / triggered AS response_rate,
    positive / nullif(answered, 0) AS positive_rate
FROM fact_helpcenter_sessions_level
JOIN (${customer_sessions}) USING (session_id)
LEFT JOIN answers USING (session_id)
WHERE csat_trigger > 0
GROUP BY 1, 2
