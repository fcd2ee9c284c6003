-- Rejection records with their order id read as an integer.
SELECT
    *,
    if(regexp_full_match(order_id, ' *[+-]?[0-9]+ *'), try_cast(order_id AS BIGINT), NULL)
        AS order_number
FROM fail_rate_order_level
