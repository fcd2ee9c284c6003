WITH shown AS (
    SELECT DISTINCT session_id, template, last_leaf_ccr, first_contact_id IS NOT NULL AS escalates
    FROM (${customer_sessions})
    JOIN fact_helpcenter_sessions_level USING (session_id)
),
rated AS (
    SELECT *, avg(escalates::INT) OVER (PARTITION BY last_leaf_ccr) AS usual FROM shown
)
SELECT
    template,
    count(*) AS sessions,
    count(*) FILTER (escalates) AS escalated,
    sum(usual) AS expected,
    escalated / nullif(expected, 0) AS ratio
FROM rated
GROUP BY 1
