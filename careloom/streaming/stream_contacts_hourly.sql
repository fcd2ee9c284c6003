SELECT
    date_trunc('hour', creation_timestamp) AS hour_start, country_name,
    if(ccr1 = 'Live Order Process', 'Live Contact', 'Non Live Contact') AS live_contact,
    count(*) AS contacts,
    avg(first_reply_time_secs) FILTER (first_reply_time_secs >= 0) AS mean_frt,
    max(first_reply_time_secs) FILTER (first_reply_time_secs >= 0) AS max_frt
FROM (${care_contacts})
GROUP BY ALL
