-- Orders with their latest records and notice, for the `days` that the including statement lists.
WITH placed AS (
    FROM fact_orders WHERE registered_date IN (FROM days) AND registered_at::DATE IN (FROM days)
),
records AS (
    SELECT DISTINCT ON (order_id) *
    FROM (${labelled_rejections})
    WHERE registered_date IN (FROM days)
    ORDER BY rejected_at DESC, registered_date DESC, ${rejection_tie_break}
),
notices AS (
    SELECT DISTINCT ON (order_number) *
    FROM (${order_notices})
    WHERE event_timestamp::DATE IN (FROM days)
    ORDER BY event_timestamp DESC, issue DESC
)
FROM (${fail_rate_dimensions})
