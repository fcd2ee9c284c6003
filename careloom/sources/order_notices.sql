-- Rider notices whose order id reads as an integer.
SELECT
    content.order_id AS spelling,
    try_cast(spelling AS BIGINT) AS order_number,
    event_timestamp,
    content.customer_notification_type AS issue
FROM delivery_notification_command
WHERE regexp_full_match(spelling, ' *[+-]?[0-9]+ *') AND order_number IS NOT NULL
