-- uses: dwd_page_view, dwd_favor_add, dwd_cart_add, dwd_order_detail
WITH signals AS (
    SELECT 'view' AS sort, user_id, page_item AS sku, view_time::TIMESTAMP AS signal_time
    FROM dwd_page_view WHERE page_id = 'good_detail' AND page_item_type = 'sku_id'
    UNION ALL
    SELECT 'favor', user_id, sku_id::VARCHAR, create_time FROM dwd_favor_add
    UNION ALL
    SELECT 'cart', user_id, sku_id::VARCHAR, create_time FROM dwd_cart_add
)
SELECT user_id, skus.id AS sku_id, sku_name, price, count(*) FILTER (sort = 'view') AS view_count,
       count(*) FILTER (sort = 'favor') AS favor_count, count(*) FILTER (sort = 'cart') AS cart_add_count,
       max(signal_time) AS last_time, '2025-06-25' AS ds
FROM signals JOIN ods_sku_info AS skus ON sku = skus.id::VARCHAR
WHERE skus.ds = '20250625' AND is_sale = '1' AND user_id IS NOT NULL
  AND signal_time::DATE BETWEEN DATE '2025-05-27' AND DATE '2025-06-25'
  AND NOT EXISTS (
      SELECT * FROM dwd_order_detail AS lines
      WHERE lines.user_id = signals.user_id AND lines.sku_id = skus.id AND lines.create_time >= signal_time
        AND lines.date_id <= '2025-06-25')
GROUP BY user_id, skus.id, sku_name, price
