-- The dimensions of the fail-rate tables for each joined row of `placed`, `records` and `notices`,
-- which the including statement defines.
SELECT
    placed.order_id,
    registered_at::DATE AS order_date, country.country_code AS country_name, order_status,
    upper(business_type.business_type_name) AS vertical_type, is_online_payment AS online_payment,
    ${derived_delivery_type} AS delivery_type,
    reject_reason, fr_owner, accionador_level1, accionador_level2, cancel_tool, autocancellation,
    vendor_accepted_before_reject, cancel_moment_customer_facing, rejected_pdt_state,
    minutes_to_cancel, rider_stage AS rider_status_at_reject,
    if(order_status <> 'REJECTED', NULL, band) AS created_to_reject_bk,
    issue AS customer_issue, issue IS NOT NULL AS has_customer_issue,
    cancellation_type AS customer_cancellation_type
FROM placed
LEFT JOIN records ON placed.order_id = records.order_number
LEFT JOIN notices ON placed.order_id = notices.order_number
