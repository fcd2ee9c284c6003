SELECT
    coalesce(nullif(l2, 'Contact without CR'), 'NULL') AS chosen_l2,
    coalesce(ccr2, 'NULL') AS agent_l2,
    count(DISTINCT contact_id) AS contacts,
    contacts / sum(contacts) OVER (PARTITION BY chosen_l2) AS share,
    chosen_l2 <> agent_l2 AS retyped
FROM (${customer_sessions})
JOIN (${care_contacts}) ON contact_id = first_contact_id
JOIN (${customer_reasons}) ON code = last_leaf_ccr
GROUP BY 1, 2
