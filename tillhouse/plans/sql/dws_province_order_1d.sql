-- uses: dwd_order_detail, province_labels
SELECT province_id, p.* EXCLUDE (province_id), count(DISTINCT order_id) AS order_count_1d,
       sum(split_original_amount) AS order_original_amount_1d, sum(split_activity_amount) AS activity_reduce_amount_1d,
       sum(split_coupon_amount) AS coupon_reduce_amount_1d, sum(split_total_amount) AS order_total_amount_1d, ds
FROM dwd_order_detail
LEFT JOIN province_labels p USING (province_id)
GROUP BY ALL
