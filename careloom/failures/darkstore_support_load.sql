SELECT
    date_trunc('month', registered_at_utc)::DATE AS month,
    if(restaurant_id IN (SELECT partner_id FROM dim_partner WHERE is_darkstore), 'Yes', 'No')
        AS isdmart,
    delivery_type,
    count(*) AS orders,
    count(*) FILTER (placed.failed) AS failed_orders,
    count(*) FILTER (journeys.sessions > 0) AS orders_with_session,
    count(*) FILTER (journeys.contacts > 0) AS orders_with_contact,
    sum(journeys.sessions)::BIGINT AS sessions,
    sum(journeys.contacts)::BIGINT AS contacts,
    avg(journeys.contacts) AS contact_rate
FROM (${distinct_orders}) AS placed
JOIN (${order_care_journey}) AS journeys USING (order_id)
GROUP BY 1, 2, 3
