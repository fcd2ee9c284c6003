-- Customers' distinct page views, numbered within their session.
SELECT
    session_id, created_at, page_id,
    bool_or(len([1 FOR entry IN contacts_created IF entry.contact_id IS NOT NULL]) > 0) IS TRUE
        AS opens_contact,
    row_number() OVER (PARTITION BY session_id ORDER BY created_at, page_id) AS step
FROM hc_navigation_steps
WHERE stakeholder = 'Customer' AND page_id IS NOT NULL
GROUP BY 1, 2, 3
