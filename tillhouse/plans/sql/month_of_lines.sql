-- The order lines of the 30 days up to the business date, with product and province labels.
-- uses: dwd_order_detail, product_labels, province_labels
SELECT *, ds >= '2025-06-19' AS in_week
FROM dwd_order_detail
LEFT JOIN product_labels USING (sku_id)
LEFT JOIN province_labels USING (province_id)
WHERE ds BETWEEN '2025-05-27' AND '2025-06-25'
