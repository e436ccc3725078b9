-- uses: dws_user_order_td, report_windows
SELECT ds, recent_days, count(*) AS new_order_user_count
FROM dws_user_order_td
JOIN report_windows ON order_date_first >= first_day
GROUP BY ALL
