-- uses: dws_user_login_td, report_windows
SELECT ds, recent_days, count(*) FILTER (login_date_first >= first_day) AS new_user_count, count(*) AS active_user_count
FROM dws_user_login_td
JOIN report_windows ON login_date_last >= first_day
GROUP BY ALL
