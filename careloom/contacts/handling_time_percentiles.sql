WITH times AS (
    SELECT
        *, unnest(['aht', 'frt']) AS metric, unnest([handling_time_secs, first_reply_time_secs])
            AS secs
    FROM (${care_contacts})
)
SELECT
    date_trunc('month', created_date)::DATE AS month, country_name, case_origin, metric,
    count(*) AS n,
    avg(secs) AS mean_secs,
    quantile_cont(secs, 0.5) AS p50,
    quantile_cont(secs, 0.9) AS p90,
    quantile_cont(secs, 0.99) AS p99,
    max(secs) AS max_secs
FROM times
WHERE secs >= 0
GROUP BY ALL
