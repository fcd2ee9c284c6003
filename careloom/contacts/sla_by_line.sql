SELECT
    date_trunc('week', created_date_mvd)::DATE AS week, lob,
    count(*) AS contacts,
    count(*) FILTER (is_sla30_fa_ind = 1) / nullif(count(is_sla30_fa_ind), 0) AS sla_rate,
    count(*) FILTER (is_transf_chat_ind = 1) / nullif(count(is_transf_chat_ind), 0)
        AS transfer_rate,
    avg(queue_time) AS mean_queue_secs,
    avg(avg_r_time) AS mean_reply_secs
FROM (${ops_contacts_upsert})
GROUP BY ALL
