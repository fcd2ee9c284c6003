WITH records AS (
    SELECT DISTINCT ON (order_number) order_number, fr_owner, reject_reason
    FROM (${numbered_rejections})
    ORDER BY rejected_at DESC, registered_date DESC, ${rejection_tie_break}
)
SELECT
    date_trunc('month', registered_at)::DATE AS month, fr_owner, reject_reason,
    count(DISTINCT placed.order_id) AS failed_orders,
    count(DISTINCT asked.order_id) AS contacted_orders,
    count(contact_id) AS contacts,
    sum(greatest(handling_time_secs, 0)) / 3600 AS agent_hours,
    agent_hours * 60 / failed_orders AS minutes_per_failure
FROM (${distinct_orders}) AS placed
LEFT JOIN records ON order_number = placed.order_id
LEFT JOIN (${care_contacts}) AS asked ON asked.order_id = placed.order_id::VARCHAR
WHERE failed
GROUP BY 1, 2, 3
