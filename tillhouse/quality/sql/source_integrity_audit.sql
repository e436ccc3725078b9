-- uses: base
SELECT 'line_without_order' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (NOT EXISTS (FROM ods_order_info o WHERE o.id = t.order_id)) AS failed_rows
FROM ods_order_detail t
UNION ALL
SELECT 'line_unknown_sku', count(*),
       count(*) FILTER (NOT EXISTS (FROM ods_sku_info s WHERE s.id = t.sku_id AND s.ds = '20250625'))
FROM ods_order_detail t
UNION ALL
SELECT 'order_without_line', count(*), count(*) FILTER (NOT EXISTS (FROM ods_order_detail l WHERE l.order_id = t.id))
FROM ods_order_info t
UNION ALL
SELECT 'order_unknown_user', count(*), count(*) FILTER (NOT EXISTS (FROM ods_user_info u WHERE u.id = t.user_id))
FROM ods_order_info t
UNION ALL
SELECT 'order_unknown_province', count(*),
       count(*) FILTER (NOT EXISTS (FROM base p WHERE p.kind = 'base_province' AND p.id = t.province_id))
FROM ods_order_info t
UNION ALL
SELECT 'order_paid_twice', count(*),
       count(*) FILTER (1 < (SELECT count(*) FROM ods_payment_info WHERE order_id = t.id AND payment_status = '1602'))
FROM ods_order_info t
UNION ALL
SELECT 'payment_without_order', count(*), count(*) FILTER (NOT EXISTS (FROM ods_order_info o WHERE o.id = t.order_id))
FROM ods_payment_info t
UNION ALL
SELECT 'status_without_order', count(*), count(*) FILTER (NOT EXISTS (FROM ods_order_info o WHERE o.id = t.order_id))
FROM ods_order_status_log t
UNION ALL
SELECT 'link_without_line', count(*),
       count(*) FILTER (NOT EXISTS (FROM ods_order_detail l WHERE l.id = t.order_detail_id))
FROM ods_order_detail_promo t
