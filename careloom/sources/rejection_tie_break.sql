-- An ORDER BY tail: of two rejection records with equal times, the greater comes first.
minutes_to_cancel DESC, reject_reason DESC, fr_owner DESC, accionador_level1 DESC,
accionador_level2 DESC, cancel_tool DESC, autocancellation DESC,
vendor_accepted_before_reject DESC, cancel_moment_customer_facing DESC, rejected_pdt_state DESC,
rider_status DESC, customer_request_cancel DESC
