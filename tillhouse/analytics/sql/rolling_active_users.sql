-- uses: page_views, report_windows
SELECT ends.ds, recent_days, count(DISTINCT v.user_id) AS user_count, count(DISTINCT v.mid_id) AS visitor_count
FROM (SELECT DISTINCT ds FROM page_views) ends
JOIN (SELECT DISTINCT ds, user_id, mid_id FROM page_views) v ON v.ds <= ends.ds
JOIN report_windows ON ends.ds::DATE - v.ds::DATE < recent_days
GROUP BY ALL
