WITH latest AS (
    SELECT DISTINCT ON (ticket_id) *
    FROM first_contact_resolution
    ORDER BY partition_date DESC, is_fcr DESC, ranking_recontact DESC
)
SELECT
    date_trunc('month', created_date)::DATE AS month, ccr1, ccr2,
    count(*) AS contacts,
    count(ticket_id) AS measured,
    count(*) FILTER (is_fcr = 1) AS solved,
    count(*) FILTER (ranking_recontact > 0) AS recontacts,
    solved / nullif(measured, 0) AS fcr_rate,
    recontacts / nullif(measured, 0) AS recontact_rate
FROM (${care_contacts})
LEFT JOIN latest ON ticket_id = contact_id
GROUP BY 1, 2, 3
