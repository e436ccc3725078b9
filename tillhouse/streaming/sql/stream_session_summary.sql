-- uses: page_views
SELECT session_id, first(user_id ORDER BY ts, user_id) FILTER (user_id IS NOT NULL) AS user_id,
       min(viewed_at) AS start_time, max(viewed_at) AS end_time, count(*) AS page_count,
       list(page_id ORDER BY ts, page_id NULLS LAST)[1] AS entry_page,
       list(page_id ORDER BY ts, page_id NULLS LAST)[-1] AS exit_page
FROM page_views
WHERE session_id IS NOT NULL AND ts IS NOT NULL
GROUP BY session_id
