-- The rate is worked out in whole hundredths, so that a half always goes up.
-- uses: dws_user_login_td
SELECT *, (20000 * retention_count + new_user_count) // (2 * new_user_count) * 0.01 AS retention_rate
FROM (
    SELECT ds, login_date_first AS create_date, (ds::DATE - login_date_first::DATE)::INT AS retention_day,
           count(*) FILTER (login_date_last = ds) AS retention_count, count(*) AS new_user_count
    FROM dws_user_login_td
    GROUP BY ALL
)
WHERE retention_day BETWEEN 1 AND 7
