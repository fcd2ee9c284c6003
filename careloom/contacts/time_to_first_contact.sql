WITH waits AS (
    SELECT
        placed.order_id, registered_at_utc, vertical,
        date_diff('second', registered_at_utc, min(creation_timestamp)) AS wait
    FROM (${distinct_orders}) AS placed
    LEFT JOIN (${care_contacts}) AS contacts
        ON contacts.order_id = placed.order_id::VARCHAR AND creation_timestamp >= registered_at_utc
    GROUP BY 1, 2, 3
)
SELECT
    date_trunc('month', registered_at_utc)::DATE AS month, vertical,
    count(*) AS orders,
    count(wait) AS contacted,
    avg(if(wait <= 900, 1, 0)) AS within_15m,
    avg(if(wait <= 3600, 1, 0)) AS within_1h,
    avg(if(wait <= 86400, 1, 0)) AS within_24h,
    quantile_cont(wait, 0.5) AS median_wait_secs
FROM waits
GROUP BY ALL
