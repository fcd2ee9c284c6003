WITH mentions(source, text) AS (
    SELECT 'hc_sessions', order_id FROM hc_sessions
    UNION ALL SELECT 'all_contacts', order_id FROM all_contacts
    UNION ALL SELECT 'csat_responses', order_id FROM csat_responses
    UNION ALL SELECT 'fail_rate_order_level', order_id FROM fail_rate_order_level
    UNION ALL SELECT 'delivery_notification_command', content.order_id
        FROM delivery_notification_command
),
numbered AS (
    SELECT *, if(regexp_full_match(text, ' *[+-]?[0-9]+ *'), try_cast(text AS BIGINT), NULL)
        AS number
    FROM mentions
)
SELECT
    source,
    CASE
        WHEN text IS NULL THEN 'null'
        WHEN text IN (SELECT order_id::VARCHAR FROM fact_orders) THEN 'exact'
        WHEN number IN (SELECT order_id FROM fact_orders) THEN 'integer_only'
        WHEN number IS NOT NULL THEN 'unknown'
        ELSE 'unreadable'
    END AS outcome,
    count(*) AS row_count,
    count(DISTINCT text) AS distinct_ids,
    count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM numbered
GROUP BY 1, 2
