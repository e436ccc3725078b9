WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY sku_id) AS baskets
    FROM (SELECT DISTINCT order_id, sku_id FROM ods_order_detail)
)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS order_count,
       count(*) / a.baskets AS confidence_a, count(*) / b.baskets AS confidence_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents a
JOIN contents b ON b.order_id = a.order_id AND a.sku_id < b.sku_id
GROUP BY a.sku_id, b.sku_id, a.baskets, b.baskets
HAVING count(*) >= 3
