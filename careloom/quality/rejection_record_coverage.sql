WITH explained AS (
    SELECT
        date_trunc('month', registered_at)::DATE AS month, country_code, failed,
        (
            SELECT count(DISTINCT [reject_reason, fr_owner])
            FROM (${numbered_rejections})
            WHERE order_number = placed.order_id
        ) AS explanations
    FROM (${distinct_orders}) AS placed
)
SELECT
    month, country_code,
    count(*) FILTER (failed) AS failed_orders,
    count(*) FILTER (failed AND explanations = 0) AS unrecorded,
    count(*) FILTER (failed AND explanations > 1) AS disputed,
    count(*) FILTER (NOT failed AND explanations > 0) AS recorded_but_stood,
    (failed_orders - unrecorded) / nullif(failed_orders, 0) AS coverage
FROM explained
GROUP BY 1, 2
HAVING failed_orders + recorded_but_stood > 0
