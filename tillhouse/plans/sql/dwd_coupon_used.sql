SELECT id, coupon_id, user_id, order_id, used_time::DATE::VARCHAR AS date_id, used_time AS payment_time, date_id AS ds
FROM ods_coupon_use
WHERE used_time IS NOT NULL
