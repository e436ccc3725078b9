-- uses: user_login_td_increment
SELECT '2025-06-25' AS ds,
       count(*) FILTER (today.login_date_last = '2025-06-18') AS user_churn_count,
       count(*) FILTER (today.login_date_last = '2025-06-25' AND eve.login_date_last <= '2025-06-17') AS user_back_count
FROM user_login_td_increment today
LEFT JOIN user_login_td_increment eve ON eve.user_id = today.user_id AND eve.ds = '2025-06-24'
WHERE today.ds = '2025-06-25'
