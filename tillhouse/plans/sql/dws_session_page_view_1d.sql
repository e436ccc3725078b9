-- uses: page_views
SELECT session_id, mid_id, brand, model, operate_system, version_code, channel,
       sum(during_time)::BIGINT AS during_time_1d, count(*) AS page_count_1d, ds
FROM page_views
GROUP BY ALL
