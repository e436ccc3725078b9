-- uses: latest_users, page_views
WITH sign_ups AS (
    SELECT user_id, channel
    FROM page_views
    WHERE page_id = 'register'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, channel) = 1
)
SELECT s.channel, count(DISTINCT u.id) AS register_count, count(DISTINCT o.user_id) AS buyer_count,
       coalesce(sum(o.total_amount), 0) AS order_amount, buyer_count / register_count AS conversion_rate
FROM latest_users u
LEFT JOIN sign_ups s ON s.user_id = u.id
LEFT JOIN ods_order_info o
    ON o.user_id = u.id AND o.create_time >= u.create_time AND o.create_time < u.create_time + INTERVAL 168 HOUR
WHERE u.create_time::DATE BETWEEN DATE '2025-05-27' AND DATE '2025-06-25'
GROUP BY s.channel
