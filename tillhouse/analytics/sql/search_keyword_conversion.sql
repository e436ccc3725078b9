-- uses: page_views
WITH details AS (
    SELECT session_id, ts, EXISTS (
        SELECT * FROM page_views AS later
        WHERE later.page_id = 'order_placed' AND later.session_id = detail.session_id AND later.ts > detail.ts
    ) AS is_fruitful
    FROM page_views AS detail WHERE page_id = 'good_detail'
), searches AS (
    SELECT page_item AS keyword, session_id,
           (SELECT bool_or(is_fruitful) FROM details WHERE details.session_id = asked.session_id AND details.ts > asked.ts)
               AS ordered
    FROM page_views AS asked WHERE page_id = 'search' AND page_item_type = 'keyword' AND page_item IS NOT NULL
)
SELECT keyword, count(*) AS search_count, count(DISTINCT session_id) AS session_count,
       count(DISTINCT session_id) FILTER (ordered IS NOT NULL) AS detail_session_count,
       count(DISTINCT session_id) FILTER (ordered) AS ordering_session_count,
       ordering_session_count / nullif(session_count, 0) AS conversion_rate
FROM searches
GROUP BY keyword
