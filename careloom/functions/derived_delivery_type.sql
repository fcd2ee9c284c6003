-- An expression: how an order reaches the customer, going by its flags.
if(business_type_id IN (9, 11), 'COURIER',
   CASE is_take_out
       WHEN 0 THEN
           CASE with_logistics WHEN true THEN 'OWN_DELIVERY' WHEN false THEN 'VENDOR_DELIVERY' END
       WHEN 1 THEN 'PICK_UP'
   END)
