WITH uses(source, code, created_date, stakeholder) AS (
    SELECT 'hc_sessions', last_leaf_ccr, created_date, stakeholder FROM hc_sessions
    UNION ALL SELECT 'csat_responses', global_ccr_code, created_date, stakeholder
        FROM csat_responses
    UNION ALL SELECT 'hc_navigation_steps', contact_reason_level_3, created_date, stakeholder
        FROM hc_navigation_steps
),
mapped AS (SELECT code AS known FROM (${customer_reasons}) WHERE code IS NOT NULL)
SELECT
    source, code, count(*) AS row_count,
    min(created_date) AS first_date, max(created_date) AS last_date,
    CASE
        WHEN lower(trim(code, ' ')) IN (SELECT lower(trim(known, ' ')) FROM mapped) THEN 'spelling'
        WHEN code IN (SELECT global_cr_code FROM global_contact_reasons) THEN 'other_category'
        ELSE 'unknown'
    END AS cause
FROM uses
WHERE stakeholder = 'Customer' AND code IS NOT NULL AND code NOT IN (FROM mapped)
GROUP BY source, code
