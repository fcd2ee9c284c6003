-- Each customer session once.
SELECT DISTINCT *, right(global_entity_id, 2) AS country_name
FROM hc_sessions
WHERE stakeholder = 'Customer'
