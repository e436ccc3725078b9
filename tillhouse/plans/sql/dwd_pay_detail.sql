-- uses: dwd_order_detail, dictionary
SELECT l.id, l.order_id, p.user_id, l.sku_id, l.province_id, l.activity_id, l.activity_rule_id, l.coupon_id,
       p.payment_type AS payment_type_code, d.name AS payment_type_name,
       p.callback_time::DATE::VARCHAR AS date_id, p.callback_time, l.sku_num, l.split_original_amount,
       l.split_activity_amount, l.split_coupon_amount, l.split_total_amount AS split_payment_amount,
       p.callback_time::DATE::VARCHAR AS ds
FROM dwd_order_detail l
JOIN ods_payment_info p ON p.order_id = l.order_id AND p.payment_status = '1602'
LEFT JOIN dictionary d ON d.parent_code = '11' AND d.dic_code = p.payment_type
