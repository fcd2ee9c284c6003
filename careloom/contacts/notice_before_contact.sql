WITH contacts AS (
    SELECT contact_id, creation_timestamp, try_cast(order_id AS BIGINT) AS order_number
    FROM (${care_contacts})
    WHERE regexp_full_match(order_id, ' *[+-]?[0-9]+ *') AND order_number IS NOT NULL
)
SELECT
    contact_id, contacts.order_number,
    max(event_timestamp) AS notified_at,
    first(issue ORDER BY event_timestamp DESC, issue DESC) AS customer_issue,
    date_diff('second', notified_at, creation_timestamp) AS seconds_since,
    count(DISTINCT event_timestamp) AS earlier_notices
FROM contacts
LEFT JOIN (${order_notices}) AS notices
    ON notices.order_number = contacts.order_number AND event_timestamp <= creation_timestamp
GROUP BY contact_id, contacts.order_number, creation_timestamp
