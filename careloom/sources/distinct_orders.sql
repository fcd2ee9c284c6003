-- Each order once.
SELECT DISTINCT
    *,
    country.country_code AS country_code,
    upper(business_type.business_type_name) AS vertical,
    order_status IS NOT DISTINCT FROM 'REJECTED' AS failed
FROM fact_orders
