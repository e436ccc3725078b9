-- uses: latest_users, page_views
SELECT u.id AS user_id, u.create_time::DATE::VARCHAR AS date_id, u.create_time,
       v.channel, v.province_id, v.version_code, v.mid_id, v.brand, v.model, v.operate_system, date_id AS ds
FROM latest_users u
LEFT JOIN page_views v ON v.page_id = 'register' AND v.user_id = u.id
