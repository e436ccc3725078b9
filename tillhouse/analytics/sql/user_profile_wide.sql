-- uses: latest_users, page_views
SELECT u.id AS user_id, u.user_level,
       (SELECT count(*) FROM ods_order_info t WHERE t.user_id = u.id) AS order_count,
       (SELECT coalesce(sum(total_amount), 0) FROM ods_order_info t WHERE t.user_id = u.id) AS order_amount,
       (SELECT max(t.create_time) FROM ods_order_info t WHERE t.user_id = u.id) AS last_order_time,
       (SELECT coalesce(sum(total_amount), 0) FROM ods_payment_info t
        WHERE t.user_id = u.id AND payment_status = '1602') AS paid_amount,
       (SELECT count(*) FROM ods_cart_favor_info t WHERE t.user_id = u.id AND kind = 'cart') AS cart_add_count,
       (SELECT count(*) FROM ods_cart_favor_info t WHERE t.user_id = u.id AND kind = 'favor') AS favor_count,
       (SELECT count(used_time) FROM ods_coupon_use t WHERE t.user_id = u.id) AS coupon_used_count,
       (SELECT count(*) FROM page_views t WHERE t.user_id = u.id) AS page_view_count,
       (SELECT count(DISTINCT mid_id) FROM page_views t WHERE t.user_id = u.id) AS device_count
FROM latest_users u
