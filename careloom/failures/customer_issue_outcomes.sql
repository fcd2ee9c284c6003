WITH histories AS (
    SELECT order_number, list(issue ORDER BY event_timestamp, issue NULLS FIRST) AS issues
    FROM (SELECT DISTINCT * EXCLUDE (spelling) FROM (${order_notices}))
    GROUP BY ALL
)
SELECT
    issues[1] AS first_issue, issues[-1] AS last_issue,
    count(*) AS orders,
    count(*) FILTER (failed) AS failed_orders,
    avg(failed::INT) AS fail_rate,
    sum(len(issues))::BIGINT AS notices
FROM (${distinct_orders})
JOIN histories ON order_number = order_id
GROUP BY ALL
