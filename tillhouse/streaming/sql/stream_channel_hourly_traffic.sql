-- uses: page_views
SELECT date_trunc('hour', viewed_at) AS window_start, channel, count(*) AS view_count,
       count(DISTINCT mid_id) AS visitor_count, sum(during_time)::BIGINT AS during_time
FROM page_views
WHERE ts IS NOT NULL
GROUP BY ALL
