WITH traits AS (
    SELECT
        order_id, date_trunc('week', registered_at)::DATE AS week, failed,
        unnest([
            'country=' || coalesce(country_code, 'NULL'),
            'delivery=' || coalesce(delivery_type, 'NULL'),
            'hour=' || strftime(registered_at, '%H'),
            'online=' || coalesce(is_online_payment::VARCHAR, 'NULL'),
            'vertical=' || coalesce(vertical, 'NULL')]) AS slice
    FROM (${distinct_orders})
),
weekly AS (
    SELECT week, slice, count(*) AS orders, count(*) FILTER (failed) AS failed_orders
    FROM (
        FROM traits
        UNION ALL
        SELECT a.* REPLACE (a.slice || '&' || b.slice AS slice)
        FROM traits AS a JOIN traits AS b ON a.order_id = b.order_id AND a.slice < b.slice
    )
    GROUP BY ALL
),
scored AS (
    SELECT
        weekly.*,
        sum(past.failed_orders) / sum(past.orders) AS base_rate,
        round(weekly.failed_orders - weekly.orders * base_rate, 6) AS excess
    FROM weekly
    JOIN weekly AS past ON past.slice = weekly.slice AND weekly.week - past.week BETWEEN 7 AND 28
    GROUP BY 1, 2, 3, 4
)
SELECT
    week, row_number() OVER (PARTITION BY week ORDER BY excess DESC, slice)::INT AS position,
    * EXCLUDE (week)
FROM scored
WHERE excess > 0
QUALIFY position <= 10
