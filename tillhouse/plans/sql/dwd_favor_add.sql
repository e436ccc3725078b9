SELECT id, user_id, sku_id, create_time::DATE::VARCHAR AS date_id, create_time, date_id AS ds
FROM ods_cart_favor_info
WHERE kind = 'favor'
