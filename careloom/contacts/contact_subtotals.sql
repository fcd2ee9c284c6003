WITH levels AS (SELECT *, unnest([0, 1, 2, 3, 4]) AS depth FROM (${care_contacts}))
SELECT
    depth,
    if(depth >= 1, date_trunc('month', created_date)::DATE, NULL) AS month,
    if(depth >= 2, country_name, NULL) AS country_name,
    if(depth >= 3, ccr1, NULL) AS ccr1,
    if(depth >= 4, ccr2, NULL) AS ccr2,
    count(*) AS contacts,
    count(DISTINCT order_id) FILTER (order_id NOT IN ('', '0')) AS orders,
    avg(handling_time_secs) FILTER (handling_time_secs >= 0) AS mean_aht
FROM levels
GROUP BY 1, 2, 3, 4, 5
