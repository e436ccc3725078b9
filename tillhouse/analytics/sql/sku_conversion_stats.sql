-- uses: page_views
WITH viewed AS (
    SELECT page_item, mid_id FROM page_views WHERE page_id = 'good_detail' AND page_item_type = 'sku_id'
), paid AS (
    SELECT order_id FROM ods_payment_info WHERE payment_status = '1602'
)
SELECT *, order_line_count / nullif(view_count, 0) AS conversion_rate
FROM (
    SELECT s.id AS sku_id,
           (SELECT count(*) FROM viewed WHERE page_item = s.id::VARCHAR) AS view_count,
           (SELECT count(DISTINCT mid_id) FROM viewed WHERE page_item = s.id::VARCHAR) AS visitor_count,
           (SELECT count(*) FROM ods_cart_favor_info t WHERE t.sku_id = s.id AND kind = 'favor') AS favor_count,
           (SELECT count(*) FROM ods_cart_favor_info t WHERE t.sku_id = s.id AND kind = 'cart') AS cart_add_count,
           (SELECT count(*) FROM ods_order_detail t WHERE t.sku_id = s.id) AS order_line_count,
           (SELECT count(*) FROM ods_order_detail t WHERE t.sku_id = s.id AND order_id IN (FROM paid))
               AS paid_line_count
    FROM ods_sku_info s
    WHERE s.ds = '20250625'
)
