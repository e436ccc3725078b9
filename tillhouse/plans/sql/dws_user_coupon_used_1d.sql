-- uses: dwd_coupon_used, dim_coupon
SELECT u.user_id, u.coupon_id, c.coupon_name, c.coupon_type_code, c.coupon_type_name, c.benefit_rule,
       count(*) AS used_count_1d, u.ds
FROM dwd_coupon_used u
LEFT JOIN dim_coupon c ON c.id = u.coupon_id
GROUP BY ALL
