-- uses: page_views
WITH steps AS MATERIALIZED (
    SELECT ds, session_id, page_id, row_number() OVER (PARTITION BY session_id ORDER BY ts, page_id) AS n
    FROM page_views
    WHERE ds = '2025-06-25'
)
SELECT here.ds, format('step-{}:{}', here.n, here.page_id) AS source,
       coalesce(format('step-{}:{}', there.n, there.page_id), 'null') AS target, count(*) AS path_count
FROM steps here
LEFT JOIN steps there ON there.session_id IS NOT DISTINCT FROM here.session_id AND there.n = here.n + 1
GROUP BY ALL
