WITH left_rows(join_name, matches) AS (
    SELECT 'order_partner', (SELECT count(*) FROM dim_partner WHERE partner_id = restaurant_id)
    FROM fact_orders
    UNION ALL
    SELECT 'session_reason', (SELECT count(*) FROM (${customer_reasons}) WHERE code = last_leaf_ccr)
    FROM hc_sessions
    UNION ALL
    SELECT 'session_fact',
        (SELECT count(*) FROM fact_helpcenter_sessions_level WHERE session_id = visit.session_id)
    FROM hc_sessions AS visit
    UNION ALL
    SELECT 'contact_fcr',
        (SELECT count(*) FROM first_contact_resolution WHERE ticket_id = contact_id)
    FROM all_contacts
    UNION ALL
    SELECT 'order_rejection',
        (SELECT count(*) FROM (${numbered_rejections}) WHERE order_number = placed.order_id)
    FROM fact_orders AS placed
)
SELECT
    join_name,
    count(matches) AS left_rows,
    count(*) FILTER (matches = 0) AS unmatched_rows,
    count(*) FILTER (matches >= 2) AS multiplied_rows,
    coalesce(max(matches), 0) AS max_matches,
    coalesce(sum(matches), 0)::BIGINT + unmatched_rows AS joined_rows
FROM unnest(['order_partner', 'session_reason', 'session_fact', 'contact_fcr', 'order_rejection'])
    AS joins(join_name)
LEFT JOIN left_rows USING (join_name)
GROUP BY join_name
