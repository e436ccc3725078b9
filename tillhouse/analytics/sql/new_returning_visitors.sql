-- uses: page_views
SELECT viewed_at::DATE::VARCHAR AS date_id, channel,
       count(DISTINCT mid_id) FILTER (on_first_day) AS new_count,
       count(DISTINCT mid_id) FILTER (NOT on_first_day) AS returning_count,
       count(DISTINCT mid_id) FILTER (NOT on_first_day AND is_new = '1') AS false_new_count
FROM (
    SELECT *, viewed_at::DATE = min(viewed_at::DATE) OVER (PARTITION BY mid_id) AS on_first_day
    FROM page_views
    WHERE mid_id IS NOT NULL AND ts IS NOT NULL
)
GROUP BY ALL
