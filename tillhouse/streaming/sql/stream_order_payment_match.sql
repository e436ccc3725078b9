SELECT o.id AS order_id, o.create_time AS order_time, p.id AS payment_id, p.callback_time AS payment_time,
       p.id IS NOT NULL AS paid_in_time
FROM ods_order_info o
LEFT JOIN ods_payment_info p
    ON p.order_id = o.id
   AND p.payment_status = '1602'
   AND p.callback_time BETWEEN o.create_time AND o.create_time + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY p.callback_time, p.id) = 1
