-- Each line once per report window in which its group has a row; counted says whether it adds to it.
-- uses: month_of_lines, report_windows
SELECT *, ds >= first_day AS counted
FROM month_of_lines
JOIN report_windows ON recent_days > 1 OR ds = first_day
