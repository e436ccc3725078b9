-- uses: dwd_order_detail, product_labels
SELECT user_id, sku_id, p.* EXCLUDE (sku_id), count(*) AS order_count_1d, sum(sku_num)::BIGINT AS order_num_1d,
       sum(split_original_amount) AS order_original_amount_1d, sum(split_activity_amount) AS activity_reduce_amount_1d,
       sum(split_coupon_amount) AS coupon_reduce_amount_1d, sum(split_total_amount) AS order_total_amount_1d, ds
FROM dwd_order_detail
LEFT JOIN product_labels p USING (sku_id)
GROUP BY ALL
