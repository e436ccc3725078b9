-- uses: page_views
SELECT table_name, (strptime(loaded, '%Y%m%d')::DATE - happened::DATE)::INT AS days_late, count(*) AS row_count,
       sum(row_count) OVER (PARTITION BY table_name ORDER BY days_late)
           / sum(row_count) OVER (PARTITION BY table_name) AS arrived_share
FROM (
    SELECT 'ods_log', viewed_at, replace(ds, '-', '') FROM page_views
    UNION ALL SELECT 'ods_order_info', create_time, ds FROM ods_order_info
    UNION ALL SELECT 'ods_order_detail', create_time, ds FROM ods_order_detail
    UNION ALL SELECT 'ods_payment_info', callback_time, ds FROM ods_payment_info
    UNION ALL SELECT 'ods_order_status_log', create_time, ds FROM ods_order_status_log
    UNION ALL SELECT 'ods_cart_favor_info', create_time, ds FROM ods_cart_favor_info
    UNION ALL SELECT 'ods_coupon_use', used_time, ds FROM ods_coupon_use
) AS arrivals(table_name, happened, loaded)
WHERE happened IS NOT NULL
GROUP BY table_name, days_late
