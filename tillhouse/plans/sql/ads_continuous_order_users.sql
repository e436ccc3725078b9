-- uses: dwd_order_detail
WITH order_days AS (
    SELECT DISTINCT user_id, ds::DATE AS order_day FROM dwd_order_detail WHERE ds BETWEEN '2025-06-19' AND '2025-06-25'
)
SELECT '2025-06-25' AS ds, 7 AS recent_days, count(DISTINCT a.user_id) AS order_continuously_user_count
FROM order_days a
JOIN order_days b ON b.user_id = a.user_id AND b.order_day = a.order_day + 1
JOIN order_days c ON c.user_id = a.user_id AND c.order_day = a.order_day + 2
