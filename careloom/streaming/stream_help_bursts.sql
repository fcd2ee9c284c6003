WITH paused AS (
    SELECT *, created_at > lag(created_at) OVER in_order + INTERVAL 30 MINUTE AS is_new
    FROM (${customer_sessions})
    WHERE order_id NOT IN ('', '0')
    WINDOW in_order AS (PARTITION BY order_id ORDER BY created_at)
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY order_id ORDER BY created_at) AS burst
    FROM paused
)
SELECT
    order_id, min(created_at) AS started_at, max(created_at) AS last_at,
    count(*) AS sessions, count(first_contact_id) > 0 AS escalated
FROM numbered
GROUP BY order_id, burst
HAVING count(*) >= 2
