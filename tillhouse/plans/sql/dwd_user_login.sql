-- uses: page_views
SELECT user_id, viewed_at::DATE::VARCHAR AS date_id, strftime(viewed_at, '%Y-%m-%d %H:%M:%S') AS login_time,
       channel, province_id, version_code, mid_id, brand, model, operate_system, ds
FROM page_views
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ds, session_id
    ORDER BY ts, user_id, channel, province_id, version_code, mid_id, brand, model, operate_system) = 1
