-- An ORDER BY list: a contact's latest leg comes first, and of equally late ones the greatest.
created_at_mvd DESC, created_date_mvd DESC, queue_time DESC, is_sla30_fa_ind DESC, avg_r_time DESC,
is_fcr_ind DESC, is_transf_chat_ind DESC, ga_ind DESC, sat_comment DESC, payment_method DESC,
lob DESC
