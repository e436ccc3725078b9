-- A session's best chance at each step is the earliest view that follows the step before.
-- uses: page_views
WITH RECURSIVE steps(step, page_id) AS (
    VALUES (1, 'home'), (2, 'good_detail'), (3, 'cart'), (4, 'order_placed'), (5, 'payment')
), hits AS MATERIALIZED (
    SELECT session_id, step, ts FROM page_views JOIN steps USING (page_id) WHERE session_id NOTNULL AND ts NOTNULL
), reached(session_id, step, ts) AS (
    SELECT session_id, step, min(ts) FROM hits WHERE step = 1 GROUP BY ALL
    UNION ALL
    SELECT h.session_id, h.step, min(h.ts)
    FROM reached r
    JOIN hits h ON h.session_id = r.session_id AND h.step = r.step + 1 AND h.ts > r.ts
    GROUP BY ALL
)
SELECT step, page_id, count(session_id) AS session_count,
       session_count / nullif(lag(session_count) OVER (ORDER BY step), 0) AS step_rate
FROM steps
LEFT JOIN reached USING (step)
GROUP BY step, page_id
