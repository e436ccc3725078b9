SELECT id, user_id, sku_id, sku_name, sku_num, '2025-06-25' AS ds
FROM ods_cart_favor_info entry
WHERE kind = 'cart' AND entry.ds <= '20250625' AND is_ordered = '0'
