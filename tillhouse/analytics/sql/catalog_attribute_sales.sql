-- uses: dwd_order_detail
WITH entries AS (
    SELECT sku_id, kind, attr_id, value_id, min(attr_name) AS attr_name, min(value_name) AS value_name
    FROM ods_sku_attr_value
    WHERE ds = '20250625' AND kind IN ('attr', 'sale_attr')
      AND sku_id IN (SELECT id FROM ods_sku_info WHERE ds = '20250625')
    GROUP BY sku_id, kind, attr_id, value_id
)
SELECT '2025-06-25' AS ds, kind, attr_id, value_id, min(attr_name) AS attr_name, min(value_name) AS value_name,
       count(DISTINCT sku_id) AS sku_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT user_id) AS user_count, sum(sku_num)::BIGINT AS order_num,
       sum(split_total_amount)::DECIMAL(16, 2) AS order_amount
FROM dwd_order_detail JOIN entries USING (sku_id)
WHERE date_id BETWEEN '2025-05-27' AND '2025-06-25'
GROUP BY kind, attr_id, value_id
