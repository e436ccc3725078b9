-- uses: page_views, dim_promotion_refer
SELECT o.id AS order_id, o.user_id, v.refer_id, r.refer_name, v.viewed_at AS touch_time
FROM ods_order_info o
LEFT JOIN page_views v
    ON v.user_id = o.user_id
   AND v.refer_id IS NOT NULL
   AND v.viewed_at BETWEEN o.create_time - INTERVAL 168 HOUR AND o.create_time
LEFT JOIN dim_promotion_refer r ON r.id = v.refer_id
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY v.ts DESC, v.refer_id) = 1
