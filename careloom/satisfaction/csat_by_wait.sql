SELECT
    CASE
        WHEN first_reply_time_secs > 600 THEN 'over_10m'
        WHEN first_reply_time_secs > 120 THEN 'up_to_10m'
        WHEN first_reply_time_secs > 30 THEN 'up_to_2m'
        WHEN first_reply_time_secs >= 0 THEN 'up_to_30s'
        ELSE 'unknown'
    END AS wait,
    (SELECT bool_or((is_fcr = 1) IS TRUE) FROM first_contact_resolution
        WHERE ticket_id = contact_id)
        AS solved,
    count(DISTINCT response_id) AS responses,
    count(DISTINCT response_id) FILTER (csat > 3) AS positive,
    positive / responses AS csat_rate
FROM (${scored_responses})
JOIN hc_sessions USING (session_id)
JOIN (${care_contacts}) ON contact_id = first_contact_id
WHERE survey_type = 'After Contact'
GROUP BY 1, 2
