SELECT table_name, strftime(strptime(loaded, '%Y%m%d'), '%Y-%m-%d') AS ds, count(*) AS row_count
FROM (
    SELECT 'ods_log', ds FROM ods_log
    UNION ALL SELECT 'ods_user_info', ds FROM ods_user_info
    UNION ALL SELECT 'ods_order_info', ds FROM ods_order_info
    UNION ALL SELECT 'ods_order_detail', ds FROM ods_order_detail
    UNION ALL SELECT 'ods_order_detail_promo', ds FROM ods_order_detail_promo
    UNION ALL SELECT 'ods_payment_info', ds FROM ods_payment_info
    UNION ALL SELECT 'ods_order_status_log', ds FROM ods_order_status_log
    UNION ALL SELECT 'ods_cart_favor_info', ds FROM ods_cart_favor_info
    UNION ALL SELECT 'ods_coupon_use', ds FROM ods_coupon_use
    UNION ALL SELECT 'ods_sku_info', ds FROM ods_sku_info
    UNION ALL SELECT 'ods_sku_attr_value', ds FROM ods_sku_attr_value
    UNION ALL SELECT 'ods_base_info', ds FROM ods_base_info
) AS raw_rows(table_name, loaded)
GROUP BY ALL
