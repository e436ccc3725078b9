-- Each snapshot, computed from all lines up to its day.
-- uses: dwd_order_detail
SELECT user_id, min(date_id) AS order_date_first, max(date_id) AS order_date_last,
       count(DISTINCT (date_id, order_id)) AS order_count_td, sum(sku_num)::BIGINT AS order_num_td,
       sum(split_original_amount) AS original_amount_td, sum(split_activity_amount) AS activity_reduce_amount_td,
       sum(split_coupon_amount) AS coupon_reduce_amount_td, sum(split_total_amount) AS total_amount_td, night AS ds
FROM dwd_order_detail
JOIN (VALUES ('2025-06-23'), ('2025-06-24'), ('2025-06-25')) AS nights(night) ON date_id <= night
GROUP BY ALL
