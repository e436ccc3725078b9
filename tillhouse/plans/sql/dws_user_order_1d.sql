-- uses: dwd_order_detail
SELECT user_id, count(DISTINCT order_id) AS order_count_1d, sum(sku_num)::BIGINT AS order_num_1d,
       sum(split_original_amount) AS order_original_amount_1d, sum(split_activity_amount) AS activity_reduce_amount_1d,
       sum(split_coupon_amount) AS coupon_reduce_amount_1d, sum(split_total_amount) AS order_total_amount_1d, ds
FROM dwd_order_detail
GROUP BY ALL
