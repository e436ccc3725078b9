-- uses: page_views, dwd_cart_add, dwd_order_detail, dwd_pay_detail
SELECT '2025-06-25' AS ds,
       count(DISTINCT [mid_id, brand, model, operate_system]) FILTER (page_id = 'home') AS home_count,
       count(DISTINCT [mid_id, brand, model, operate_system]) FILTER (page_id = 'good_detail') AS good_detail_count,
       (SELECT count(DISTINCT [f.user_id]) FROM dwd_cart_add f WHERE f.ds = '2025-06-25') AS cart_count,
       (SELECT count(DISTINCT [f.user_id]) FROM dwd_order_detail f WHERE f.ds = '2025-06-25') AS order_count,
       (SELECT count(DISTINCT [f.user_id]) FROM dwd_pay_detail f WHERE f.ds = '2025-06-25') AS payment_count
FROM page_views v
WHERE v.ds = '2025-06-25'
