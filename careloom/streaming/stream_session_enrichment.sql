WITH traits AS (
    SELECT
        order_id AS oorder, business_type.business_type_name AS vertical,
        if(restaurant_id IN (SELECT partner_id FROM dim_partner WHERE is_darkstore), 'Yes', 'No')
            AS isdmart
    FROM (${distinct_orders})
)
SELECT
    session_id, created_at::DATE AS created_date, country_name,
    coalesce((SELECT min(l1) FROM (${customer_reasons}) WHERE code = last_leaf_ccr), 'NULL')
        AS ccr1,
    traits.*,
    first_contact_id IS NOT NULL AS escalated
FROM (${customer_sessions})
LEFT JOIN traits ON order_id = oorder::VARCHAR
