-- uses: page_views, dim_promotion_pos, dim_promotion_refer
WITH brought AS (
    SELECT 'pos' AS source_kind, from_pos_id AS source_id, pos_location AS source_name, mid_id, session_id, ts
    FROM page_views LEFT JOIN dim_promotion_pos ON id = from_pos_id
    UNION ALL
    SELECT 'refer', refer_id, refer_name, mid_id, session_id, ts
    FROM page_views LEFT JOIN dim_promotion_refer ON id = refer_id
)
SELECT source_kind, source_id, source_name, count(*) AS view_count, count(DISTINCT mid_id) AS visitor_count,
       count(DISTINCT session_id) AS session_count,
       count(DISTINCT session_id) FILTER (
           EXISTS (FROM page_views o WHERE o.page_id = 'order_placed' AND o.session_id = b.session_id AND o.ts > b.ts)
       ) AS ordering_session_count
FROM brought b
WHERE source_id IS NOT NULL
GROUP BY source_kind, source_id, source_name
