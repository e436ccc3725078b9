-- uses: windowed_lines
SELECT '2025-06-25' AS ds, recent_days, tm_id, tm_name,
       count(*) FILTER (counted) AS order_count, count(DISTINCT user_id) FILTER (counted) AS order_user_count
FROM windowed_lines
GROUP BY ALL
