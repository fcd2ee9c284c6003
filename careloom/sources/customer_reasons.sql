-- The customers' branch of the reason tree, repeats included.
SELECT
    global_cr_code AS code,
    contact_reason_l1 AS l1, contact_reason_l2 AS l2, contact_reason_l3 AS l3
FROM global_contact_reasons
WHERE contact_category = 'Customer'
