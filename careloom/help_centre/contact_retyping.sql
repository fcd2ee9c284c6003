WITH openings AS (
    SELECT *, unnest(contacts_created).contact_id AS contact_id
    FROM hc_navigation_steps
    WHERE stakeholder = 'Customer' AND created_date BETWEEN DATE '2024-06-30' AND DATE '2025-01-28'
)
SELECT DISTINCT ON (contact_id)
    contact_id, session_id, page_id, l3 AS ccr3_hc, contact_reason_l3 AS ccr3_agent,
    if(l3 <> contact_reason_l3, 1, 0)::BIGINT AS retyp
FROM (${care_contacts}) AS contacts
LEFT JOIN openings USING (contact_id)
LEFT JOIN (${customer_reasons}) ON code = contact_reason_level_3
WHERE contacts.created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
ORDER BY created_at, session_id, page_id NULLS LAST, l3 NULLS LAST
