WITH placed AS (
    FROM fact_orders
    WHERE registered_date BETWEEN DATE '2024-06-30' AND DATE '2024-10-28'
        AND registered_at::DATE BETWEEN DATE '2024-07-01' AND DATE '2024-10-27'
),
records AS (
    FROM (${labelled_rejections})
    WHERE registered_date BETWEEN DATE '2024-06-30' AND DATE '2024-10-28'
),
notices AS (
    SELECT DISTINCT ON (spelling) *
    FROM (${order_notices})
    WHERE event_timestamp::DATE BETWEEN DATE '2024-07-01' AND DATE '2024-10-27'
    ORDER BY event_timestamp, issue NULLS FIRST
),
slices AS (
    SELECT
        * EXCLUDE (order_id),
        count(DISTINCT order_id) AS total_orders,
        count(*) FILTER (order_status = 'REJECTED') AS fail_order
    FROM (${fail_rate_dimensions})
    GROUP BY ALL
)
-- Actor and tool are dimensions, so each count by actor is all of a slice's failures or none.
SELECT
    slices.* RENAME (order_status AS status),
    if(accionador_level1 = 'USER', fail_order, 0) AS cus_fail_rate,
    if(accionador_level2 = 'USER SELF MANAGED', fail_order, 0) AS cus_self_fail_rate,
    if(cancel_tool IN ('HC_AUTOCANCELLATION', 'HC_DEEPLINK_AUTOCANCELLATION'), fail_order, 0)
        AS hc_autocancel,
    if(accionador_level2 = 'CUSTOMER SERVICE', fail_order, 0) AS agent_fail_rate,
    if(cancel_tool = 'OM_AUTOCANCELLATION', fail_order, 0) AS otp_fail_rate,
    o_day, o_week, o_month,
    fail_order / COLUMNS('^o_(.*)') AS 'fr_\1'
FROM slices
JOIN (${order_totals_by_period}) USING (order_date, country_name)
