-- Orders filed in the padded default window, once per copy and partner row.
SELECT
    fact_orders.*, business_type.business_type_name AS vertical,
    if(is_darkstore, 'Yes', 'No') AS isdmart
FROM fact_orders
LEFT JOIN dim_partner ON restaurant_id = partner_id
WHERE registered_date BETWEEN DATE '2024-06-30' AND DATE '2025-01-28'
