-- Rejection records with their rider stage, band of minutes and kind of customer cancellation.
WITH
-- The dashboards' labels for the states of a rider.
stages(state, label) AS (
    VALUES
        ('pending', 'a. pending'),
        ('scheduled', 'b. scheduled'),
        ('queued', 'c. queued'),
        ('dispatched', 'd. dispatched'),
        ('courier_notified', 'e. courier_notified'),
        ('accepted', 'f. accepted'),
        ('near_pickup', 'g. near_pickup'),
        ('picked_up', 'h. picked_up'),
        ('left_pickup', 'i. left_pickup'),
        ('near_dropoff', 'j. near_dropoff'),
        ('completed', 'k. completed'),
        ('cancelled', 'l. cancelled')
),
-- The dashboards' bands of minutes, by exclusive upper bound.
bands(bound, label) AS (
    VALUES
        (5, '1. 00 to 05 min'),
        (10, '2. 05 to 10 min'),
        (20, '3. 10 to 20 min'),
        (30, '4. 20 to 30 min'),
        (40, '5. 30 to 40 min'),
        (50, '6. 40 to 50 min'),
        (60, '7. 50 to 60 min'),
        ('infinity'::DOUBLE, '8. over 60 min')
),
parts AS (
    SELECT
        *,
        cancel_moment_customer_facing = '6-After dropoff' AS delivered,
        rejected_pdt_state IN ('3.Late', '4.Late more than 10') AS late,
        accionador_level2 = 'USER SELF MANAGED' AS alone
    FROM (${numbered_rejections})
)
SELECT
    * EXCLUDE (delivered, late, alone),
    (SELECT label FROM stages WHERE state = rider_status AND rejected_at NOTNULL) AS rider_stage,
    if(delivered, '9. delivered',
       (SELECT arg_min(label, bound) FROM bands WHERE minutes_to_cancel < bound)) AS band,
    if(customer_request_cancel,
       coalesce(
           CASE WHEN alone THEN 'self_cancel' WHEN NOT alone THEN 'cs_cancel' END || CASE
               WHEN vendor_accepted_before_reject IS NULL THEN NULL
               WHEN NOT vendor_accepted_before_reject THEN '_bf_vendor_acceptance'
               WHEN delivered THEN '_delivered'
               WHEN NOT delivered AND late THEN '_delay'
               WHEN NOT delivered AND NOT late THEN '_af_vendor_acceptance'
           END,
           'other'),
       NULL) AS cancellation_type
FROM parts
