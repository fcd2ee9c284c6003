WITH contacts AS (
    SELECT
        *,
        if(regexp_full_match(order_id, ' *[+-]?[0-9]+ *'), try_cast(order_id AS BIGINT), NULL)
            AS number
    FROM all_contacts
)
SELECT contact_id, 'unreadable_order_id' AS rule, created_date
FROM contacts WHERE order_id IS NOT NULL AND number IS NULL
UNION SELECT contact_id, 'unknown_order', created_date
FROM contacts WHERE number IS NOT NULL AND number NOT IN (SELECT order_id FROM fact_orders)
UNION SELECT contact_id, 'resolved_before_created', created_date
FROM contacts WHERE resolution_timestamp < creation_timestamp
UNION SELECT contact_id, 'negative_duration', created_date
FROM contacts WHERE handling_time_secs < 0 OR first_reply_time_secs < 0
UNION SELECT contact_id, 'no_country', created_date
FROM contacts WHERE regexp_full_match(right(global_entity_id, 2), '[A-Z][A-Z]') IS NOT TRUE
