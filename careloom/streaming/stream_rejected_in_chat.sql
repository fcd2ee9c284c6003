SELECT DISTINCT
    contact_id, rejected_at, order_id, country_name,
    date_diff('second', creation_timestamp, rejected_at) AS seconds_into_contact
FROM (${care_contacts})
JOIN fail_rate_order_level USING (order_id)
WHERE accionador_level2 = 'CUSTOMER SERVICE'
    AND date_trunc('second', rejected_at)
        BETWEEN date_trunc('second', creation_timestamp) AND resolution_timestamp
