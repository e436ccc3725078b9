-- The rate is worked out in whole hundredths, so that a half always goes up.
-- uses: latest_users, log_lines, page_views
WITH chances AS (
    SELECT id, create_time::DATE AS cohort, unnest(range(1, 31))::INT AS retention_day FROM latest_users
)
SELECT cohort::VARCHAR AS create_date, retention_day, count(*) AS new_user_count, count(a.user_id) AS retention_count,
       (20000 * retention_count + new_user_count) // (2 * new_user_count) * 0.01 AS retention_rate
FROM chances c
LEFT JOIN (SELECT DISTINCT user_id, ds FROM page_views) a ON a.user_id = c.id AND a.ds::DATE = cohort + retention_day
WHERE cohort >= (SELECT min(ds)::DATE FROM log_lines) AND cohort + retention_day <= DATE '2025-06-25'
GROUP BY cohort, retention_day
