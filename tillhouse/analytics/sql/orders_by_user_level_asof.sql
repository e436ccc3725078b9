-- uses: masked_users
SELECT o.create_time::DATE::VARCHAR AS date_id, u.user_level, count(*) AS order_count,
       count(DISTINCT o.user_id) AS user_count, sum(o.total_amount) AS total_amount
FROM ods_order_info o
ASOF LEFT JOIN masked_users u ON u.id = o.user_id AND u.loaded <= o.create_time::DATE
GROUP BY ALL
