-- uses: dwd_coupon_used, dim_coupon
SELECT u.ds, u.coupon_id, c.coupon_name, count(*) AS used_count, count(DISTINCT [u.user_id]) AS used_user_count
FROM dwd_coupon_used u
LEFT JOIN dim_coupon c ON c.id = u.coupon_id
WHERE u.ds = '2025-06-25'
GROUP BY ALL
