SELECT report, partition_date, count(*) AS row_count
FROM (
    SELECT 'session_level', created_date FROM (${session_level})
    UNION ALL SELECT 'contact_performance', created_date FROM (${contact_performance})
    UNION ALL SELECT 'overall_follow', created_date FROM (${overall_follow})
    UNION ALL SELECT 'csat_attributes', created_date FROM (${csat_attributes})
    UNION ALL SELECT 'fail_rate_v3', order_date FROM (${fail_rate_v3})
    UNION ALL SELECT 'fail_rate_v2', order_date FROM (${fail_rate_v2})
) AS written(report, partition_date)
GROUP BY ALL
