-- The bounce rate is worked out in whole hundredths, so that a half always goes up.
-- uses: dws_session_page_view_1d, report_windows
SELECT night::VARCHAR AS ds, recent_days, channel,
       count(DISTINCT mid_id) AS uv_count,
       (sum(during_time_1d) // (1000 * nullif(count(during_time_1d), 0)))::BIGINT AS avg_duration_sec,
       (sum(page_count_1d) // count(*))::BIGINT AS avg_page_count,
       count(*) AS sv_count,
       (200 * count(*) FILTER (page_count_1d = 1) + count(*)) // (2 * count(*)) * 0.01 AS bounce_rate
FROM dws_session_page_view_1d s
JOIN (VALUES (DATE '2025-06-23'), (DATE '2025-06-24'), (DATE '2025-06-25')) AS nights(night) ON s.ds::DATE <= night
JOIN report_windows ON s.ds::DATE > night - recent_days
GROUP BY ALL
