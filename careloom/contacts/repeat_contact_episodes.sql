WITH paused AS (
    SELECT *, creation_timestamp > lag(creation_timestamp) OVER in_order + INTERVAL 24 HOUR
        AS is_new
    FROM (${care_contacts})
    WHERE order_id NOT IN ('', '0')
    WINDOW in_order AS (PARTITION BY order_id ORDER BY creation_timestamp, contact_id)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (is_new) OVER (PARTITION BY order_id ORDER BY creation_timestamp) AS episode
    FROM paused
)
SELECT
    first(contact_id ORDER BY creation_timestamp, contact_id) AS first_contact_id,
    order_id,
    last(contact_id ORDER BY creation_timestamp, contact_id) AS last_contact_id,
    min(creation_timestamp) AS started_at,
    max(creation_timestamp) AS last_contact_at,
    count(*) AS contacts,
    count(DISTINCT contact_reason_l3) AS reasons,
    sum(greatest(handling_time_secs, 0))::BIGINT AS handling_secs
FROM numbered
GROUP BY order_id, episode
HAVING count(*) >= 2
