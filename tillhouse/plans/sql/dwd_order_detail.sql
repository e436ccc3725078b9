SELECT l.id, l.order_id, o.user_id, l.sku_id, o.province_id, a.activity_id, a.activity_rule_id, c.coupon_id,
       l.create_time::DATE::VARCHAR AS date_id, l.create_time, l.sku_num,
       (l.sku_num * l.order_price)::DECIMAL(16, 2) AS split_original_amount,
       coalesce(l.split_activity_amount, 0) AS split_activity_amount,
       coalesce(l.split_coupon_amount, 0) AS split_coupon_amount,
       l.split_total_amount, date_id AS ds
FROM ods_order_detail l
LEFT JOIN ods_order_info o ON o.id = l.order_id
LEFT JOIN ods_order_detail_promo a ON a.kind = 'activity' AND a.order_detail_id = l.id
LEFT JOIN ods_order_detail_promo c ON c.kind = 'coupon' AND c.order_detail_id = l.id
