WITH actors AS (
    SELECT DISTINCT ON (order_number) order_number AS order_id, accionador_level1
    FROM (${numbered_rejections}) AS records
    ORDER BY rejected_at DESC, registered_date DESC, ${rejection_tie_break}
),
numbered AS (
    SELECT
        restaurant_id, registered_at_utc, failed, accionador_level1,
        count(*) FILTER (NOT failed) OVER (PARTITION BY restaurant_id ORDER BY registered_at_utc)
            AS stood_so_far
    FROM (${distinct_orders}) LEFT JOIN actors USING (order_id)
    WHERE restaurant_id IS NOT NULL
)
SELECT
    restaurant_id, min(registered_at_utc) AS started_at, max(registered_at_utc) AS last_at,
    count(*) AS failed_orders
FROM numbered
WHERE failed AND accionador_level1 = 'STORE'
GROUP BY restaurant_id, stood_so_far
HAVING failed_orders >= 3
