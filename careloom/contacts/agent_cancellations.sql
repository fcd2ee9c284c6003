WITH cancellations AS (
    SELECT DISTINCT order_id, rejected_at
    FROM fail_rate_order_level
    WHERE accionador_level2 = 'CUSTOMER SERVICE'
        AND order_id IS NOT NULL AND rejected_at IS NOT NULL
)
SELECT
    cancellations.order_id, rejected_at,
    count(open.contact_id) AS open_contacts,
    first(open.contact_id ORDER BY creation_timestamp DESC, open.contact_id DESC) AS contact_id,
    date_diff('second', max(creation_timestamp), rejected_at) AS seconds_into_contact
FROM cancellations
LEFT JOIN (${care_contacts}) AS open
    ON open.order_id = cancellations.order_id
    AND date_trunc('second', rejected_at)
        BETWEEN date_trunc('second', creation_timestamp) AND resolution_timestamp
GROUP BY 1, 2
