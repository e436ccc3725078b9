-- uses: dim_coupon
SELECT u.used_time::DATE::VARCHAR AS ds, u.coupon_id, c.coupon_name,
       count(*) AS used_count, count(DISTINCT [u.user_id]) AS used_user_count
FROM ods_coupon_use u
LEFT JOIN dim_coupon c ON c.id = u.coupon_id
WHERE u.used_time::DATE IN (DATE '2025-06-24', DATE '2025-06-25')
   OR (u.used_time::DATE < DATE '2025-06-24' AND u.ds <= '20250624')
GROUP BY ALL
