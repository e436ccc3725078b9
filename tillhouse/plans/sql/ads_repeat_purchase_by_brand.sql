-- The rate is worked out in whole hundredths, so that a half always goes up.
-- uses: month_of_lines
SELECT '2025-06-25' AS ds, 30 AS recent_days, tm_id, tm_name,
       (200 * count(*) FILTER (line_count > 1) + count(*)) // (2 * count(*)) * 0.01 AS order_repeat_rate
FROM (SELECT tm_id, tm_name, user_id, count(*) AS line_count FROM month_of_lines GROUP BY ALL)
GROUP BY ALL
