WITH first_payment AS (
    SELECT * FROM ods_payment_info
    WHERE payment_status = '1602'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY callback_time NULLS LAST, id) = 1
), finish AS (
    SELECT order_id, min(create_time) AS finish_time FROM ods_order_status_log WHERE order_status = '1004' GROUP BY ALL
)
SELECT o.id AS order_id, o.user_id, o.province_id,
       o.create_time::DATE::VARCHAR AS order_date_id, o.create_time AS order_time,
       p.callback_time::DATE::VARCHAR AS payment_date_id, p.callback_time AS payment_time,
       f.finish_time::DATE::VARCHAR AS finish_date_id, f.finish_time,
       o.original_total_amount AS original_amount, o.activity_reduce_amount AS activity_reduce,
       o.coupon_reduce_amount AS coupon_reduce, o.total_amount, coalesce(p.total_amount, 0) AS payment_amount,
       coalesce(finish_date_id, '9999-12-31') AS ds
FROM ods_order_info o
LEFT JOIN first_payment p ON p.order_id = o.id
LEFT JOIN finish f ON f.order_id = o.id
