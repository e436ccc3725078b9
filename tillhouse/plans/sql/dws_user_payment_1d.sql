SELECT p.user_id, count(DISTINCT order_id) AS payment_count_1d, sum(l.sku_num)::BIGINT AS payment_num_1d,
       sum(l.split_total_amount) AS payment_amount_1d, p.callback_time::DATE::VARCHAR AS ds
FROM ods_order_detail l
JOIN ods_payment_info p USING (order_id)
WHERE p.payment_status = '1602'
GROUP BY ALL
