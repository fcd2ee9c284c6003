SELECT
    created_date, count(*) AS row_count, count(DISTINCT session_id) AS sessions,
    bool_or(session_id IN (
        SELECT session_id FROM hc_sessions AS late WHERE late.created_date > DATE '2025-01-20'
    )) AS rewritten
FROM (${session_level})
GROUP BY created_date
