WITH counts AS (
    SELECT source, lag_days::INT AS lag_days, count(*) AS row_count
    FROM (
        SELECT 'fact_orders', registered_date - registered_at::DATE FROM fact_orders
        UNION ALL SELECT 'hc_sessions', created_date - created_at::DATE FROM hc_sessions
        UNION ALL
        SELECT 'hc_navigation_steps', created_date - created_at::DATE FROM hc_navigation_steps
        UNION ALL SELECT 'all_contacts', created_date - creation_timestamp::DATE FROM all_contacts
        UNION ALL SELECT 'ops_contacts', created_date_mvd - created_at_mvd::DATE FROM ops_contacts
    ) AS lags(source, lag_days)
    WHERE lag_days IS NOT NULL
    GROUP BY ALL
)
SELECT
    own.*,
    own.row_count / sum(other.row_count) AS share,
    sum(if(abs(other.lag_days) > abs(own.lag_days), other.row_count, 0)) / sum(other.row_count)
        AS missed_share
FROM counts AS own
JOIN counts AS other USING (source)
GROUP BY own.source, own.lag_days, own.row_count
