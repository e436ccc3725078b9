-- uses: page_views
WITH marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid_id ORDER BY ts) >= 1800000, true) AS opens
    FROM page_views
    WHERE mid_id IS NOT NULL AND ts IS NOT NULL
)
SELECT mid_id, visit_no, min(viewed_at) AS start_time, max(viewed_at) AS end_time,
       count(*) AS page_count, count(DISTINCT session_id) AS session_count
FROM (SELECT *, (sum(opens::INT) OVER (PARTITION BY mid_id ORDER BY ts))::INT AS visit_no FROM marked)
GROUP BY ALL
