WITH timed AS (
    SELECT *, date_diff('second', creation_timestamp, resolution_timestamp) AS secs
    FROM (${care_contacts})
    WHERE resolution_timestamp IS NULL OR resolution_timestamp >= creation_timestamp
)
SELECT
    date_trunc('month', created_date)::DATE AS month, case_origin, ccr1,
    count(*) AS contacts,
    count(*) - count(secs) AS still_open,
    count(*) FILTER (secs <= 900) / contacts AS within_15m,
    count(*) FILTER (secs <= 3600) / contacts AS within_1h,
    count(*) FILTER (secs <= 86400) / contacts AS within_24h,
    quantile_cont(secs, 0.5) AS median_secs,
    quantile_cont(secs, 0.9) AS p90_secs
FROM timed
GROUP BY 1, 2, 3
