-- Customer contacts handled by customer care, copies included.
SELECT *, right(global_entity_id, 2) AS country_name
FROM all_contacts
WHERE stakeholder = 'Customer' AND contact_resolution_skill <> 'courier-business'
