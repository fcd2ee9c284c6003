SELECT DISTINCT ON (contact_id) *
FROM ops_contacts
WHERE service = 'Customer' AND contact_id IS NOT NULL
ORDER BY ${latest_leg_first}
