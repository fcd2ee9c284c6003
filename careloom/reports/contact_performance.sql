WITH contacts AS (
    SELECT labelled.*
    FROM (${care_contacts}) AS labelled
    JOIN (${care_contact_rows}) AS copies USING (contact_id)
    WHERE labelled.created_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
),
last_legs AS (
    SELECT DISTINCT ON (contact_id) *
    FROM ops_contacts
    WHERE service = 'Customer' AND created_date_mvd BETWEEN DATE '2024-06-30' AND DATE '2025-01-28'
    ORDER BY ${latest_leg_first}
),
last_records AS (
    SELECT DISTINCT ON (order_id) *
    FROM fail_rate_order_level
    WHERE registered_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-27'
    ORDER BY registered_date DESC, rejected_at DESC, ${rejection_tie_break}
),
verdicts AS (
    SELECT ticket_id, is_fcr, coalesce(ranking_recontact > 0, false)::BIGINT AS recontact
    FROM first_contact_resolution
    WHERE partition_date BETWEEN DATE '2024-06-30' AND DATE '2025-01-28'
)
SELECT
    contact_id, created_date, country_name,
    creation_timestamp AS created_at_utc, resolution_timestamp AS resolution_at_utc,
    case_origin, ccr1, ccr2, ccr3, local_contact_reason AS ccr4,
    handling_time_secs AS aht, first_reply_time_secs AS frt,
    queue_time, is_sla30_fa_ind, avg_r_time,
    (ticket_id IS NOT NULL)::BIGINT AS frc_base, is_fcr, recontact,
    is_transf_chat_ind, ga_ind, sat_comment, payment_method AS lob,
    delivery_type, is_preorder, vertical, contacts.order_id, stakeholder_entry_point, isdmart,
    (accionador_level2 = 'CUSTOMER SERVICE'
        AND date_trunc('second', rejected_at)
            BETWEEN date_trunc('second', creation_timestamp) AND resolution_timestamp
    ) IS TRUE AS rejected_in_this_chat
FROM contacts
LEFT JOIN last_legs USING (contact_id)
LEFT JOIN verdicts ON contact_id = ticket_id
LEFT JOIN last_records ON contacts.order_id = last_records.order_id
LEFT JOIN (${order_traits}) AS traits ON contacts.order_id = traits.order_id::VARCHAR
