-- uses: month_of_lines
SELECT province_id, province_name, area_code, iso_code, iso_3166_2,
       count(DISTINCT (date_id, order_id)) FILTER (in_week) AS order_count_7d,
       sum(if(in_week, split_original_amount, 0)) AS order_original_amount_7d,
       sum(if(in_week, split_activity_amount, 0)) AS activity_reduce_amount_7d,
       sum(if(in_week, split_coupon_amount, 0)) AS coupon_reduce_amount_7d,
       sum(if(in_week, split_total_amount, 0)) AS order_total_amount_7d,
       count(DISTINCT (date_id, order_id)) AS order_count_30d,
       sum(split_original_amount) AS order_original_amount_30d,
       sum(split_activity_amount) AS activity_reduce_amount_30d,
       sum(split_coupon_amount) AS coupon_reduce_amount_30d,
       sum(split_total_amount) AS order_total_amount_30d,
       '2025-06-25' AS ds
FROM month_of_lines
GROUP BY ALL
