-- uses: month_of_lines
SELECT user_id, sku_id, sku_name, COLUMNS('^category'), tm_id, tm_name,
       count(*) FILTER (in_week) AS order_count_7d,
       sum(if(in_week, sku_num, 0))::BIGINT AS order_num_7d,
       sum(if(in_week, split_original_amount, 0)) AS order_original_amount_7d,
       sum(if(in_week, split_activity_amount, 0)) AS activity_reduce_amount_7d,
       sum(if(in_week, split_coupon_amount, 0)) AS coupon_reduce_amount_7d,
       sum(if(in_week, split_total_amount, 0)) AS order_total_amount_7d,
       count(*) AS order_count_30d,
       sum(sku_num)::BIGINT AS order_num_30d,
       sum(split_original_amount) AS order_original_amount_30d,
       sum(split_activity_amount) AS activity_reduce_amount_30d,
       sum(split_coupon_amount) AS coupon_reduce_amount_30d,
       sum(split_total_amount) AS order_total_amount_30d,
       '2025-06-25' AS ds
FROM month_of_lines
GROUP BY ALL
