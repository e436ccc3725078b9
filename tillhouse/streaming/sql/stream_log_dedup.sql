-- uses: page_views
SELECT viewed_at::DATE::VARCHAR AS date_id, page_id, count(*) AS view_count, sum(during_time)::BIGINT AS during_time
FROM (SELECT DISTINCT log, viewed_at, page_id, during_time FROM page_views WHERE ts IS NOT NULL)
GROUP BY ALL
