-- Each customer-care contact once, with the agent's reasons as dashboards label them.
SELECT DISTINCT
    *,
    if(contact_reason_l1 = 'Contact without CR', 'NULL', contact_reason_l1) AS ccr1,
    if(contact_reason_l2 = 'Contact without CR', 'NULL', contact_reason_l2) AS ccr2,
    if(contact_reason_l3 = 'Contact without CR', 'NULL', contact_reason_l3) AS ccr3
FROM (${care_contact_rows})
