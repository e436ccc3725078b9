-- uses: page_views
SELECT mid_id, brand, model, operate_system, page_id,
       sum(during_time)::BIGINT AS during_time_1d, count(*) AS view_count_1d, ds
FROM page_views
GROUP BY ALL
