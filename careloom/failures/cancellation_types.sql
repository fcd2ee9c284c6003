WITH latest AS (
    SELECT DISTINCT ON (order_id) *
    FROM (${labelled_rejections})
    WHERE order_id IS NOT NULL
    ORDER BY rejected_at DESC, registered_date DESC, ${rejection_tie_break}
)
SELECT
    date_trunc('month', registered_date)::DATE AS month,
    cancellation_type AS customer_cancellation_type,
    count(*) AS orders,
    count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM latest
GROUP BY 1, 2
