SELECT
    order_number AS order_id,
    min(event_timestamp) AS first_at,
    first(issue ORDER BY event_timestamp, issue NULLS FIRST) AS first_issue,
    max(event_timestamp) AS last_at,
    last(issue ORDER BY event_timestamp, issue NULLS FIRST) AS customer_issue,
    customer_issue IS NOT NULL AS has_customer_issue
FROM (${order_notices})
GROUP BY order_number
