-- uses: dim_activity, dim_coupon, dim_date, dim_promotion_pos, dim_promotion_refer, dim_province, dim_sku
-- uses: dim_user_zip, dwd_cart_add, dwd_cart_snapshot, dwd_coupon_used, dwd_favor_add, dwd_order_detail
-- uses: dwd_page_view, dwd_pay_detail, dwd_trade_flow, dwd_user_login, dwd_user_register, dws_province_order_1d
-- uses: dws_province_order_nd, dws_session_page_view_1d, dws_sku_favor_1d, dws_user_cart_add_1d
-- uses: dws_user_coupon_used_1d, dws_user_login_td, dws_user_order_1d, dws_user_order_td, dws_user_payment_1d
-- uses: dws_user_sku_order_1d, dws_user_sku_order_nd, dws_visitor_page_view_1d, ads_continuous_order_users
-- uses: ads_coupon_stats, ads_new_order_user_stats, ads_order_by_province, ads_order_stats_by_brand
-- uses: ads_order_stats_by_category, ads_order_to_pay_interval, ads_page_path, ads_repeat_purchase_by_brand
-- uses: ads_sku_cart_top_three_by_category, ads_sku_favor_top_three_by_brand, ads_traffic_by_channel
-- uses: ads_user_action_funnel, ads_user_change, ads_user_retention, ads_user_stats
SELECT job, left(job, 3) AS layer, row_count, partition_count
FROM (
    SELECT 'dim_activity', count(*), count(DISTINCT ds) FROM dim_activity
    UNION ALL SELECT 'dim_coupon', count(*), count(DISTINCT ds) FROM dim_coupon
    UNION ALL SELECT 'dim_date', count(*), count(DISTINCT ds) FROM dim_date
    UNION ALL SELECT 'dim_promotion_pos', count(*), count(DISTINCT ds) FROM dim_promotion_pos
    UNION ALL SELECT 'dim_promotion_refer', count(*), count(DISTINCT ds) FROM dim_promotion_refer
    UNION ALL SELECT 'dim_province', count(*), count(DISTINCT ds) FROM dim_province
    UNION ALL SELECT 'dim_sku', count(*), count(DISTINCT ds) FROM dim_sku
    UNION ALL SELECT 'dim_user_zip', count(*), count(DISTINCT ds) FROM dim_user_zip
    UNION ALL SELECT 'dwd_cart_add', count(*), count(DISTINCT ds) FROM dwd_cart_add
    UNION ALL SELECT 'dwd_cart_snapshot', count(*), count(DISTINCT ds) FROM dwd_cart_snapshot
    UNION ALL SELECT 'dwd_coupon_used', count(*), count(DISTINCT ds) FROM dwd_coupon_used
    UNION ALL SELECT 'dwd_favor_add', count(*), count(DISTINCT ds) FROM dwd_favor_add
    UNION ALL SELECT 'dwd_order_detail', count(*), count(DISTINCT ds) FROM dwd_order_detail
    UNION ALL SELECT 'dwd_page_view', count(*), count(DISTINCT ds) FROM dwd_page_view
    UNION ALL SELECT 'dwd_pay_detail', count(*), count(DISTINCT ds) FROM dwd_pay_detail
    UNION ALL SELECT 'dwd_trade_flow', count(*), count(DISTINCT ds) FROM dwd_trade_flow
    UNION ALL SELECT 'dwd_user_login', count(*), count(DISTINCT ds) FROM dwd_user_login
    UNION ALL SELECT 'dwd_user_register', count(*), count(DISTINCT ds) FROM dwd_user_register
    UNION ALL SELECT 'dws_province_order_1d', count(*), count(DISTINCT ds) FROM dws_province_order_1d
    UNION ALL SELECT 'dws_province_order_nd', count(*), count(DISTINCT ds) FROM dws_province_order_nd
    UNION ALL SELECT 'dws_session_page_view_1d', count(*), count(DISTINCT ds) FROM dws_session_page_view_1d
    UNION ALL SELECT 'dws_sku_favor_1d', count(*), count(DISTINCT ds) FROM dws_sku_favor_1d
    UNION ALL SELECT 'dws_user_cart_add_1d', count(*), count(DISTINCT ds) FROM dws_user_cart_add_1d
    UNION ALL SELECT 'dws_user_coupon_used_1d', count(*), count(DISTINCT ds) FROM dws_user_coupon_used_1d
    UNION ALL SELECT 'dws_user_login_td', count(*), count(DISTINCT ds) FROM dws_user_login_td
    UNION ALL SELECT 'dws_user_order_1d', count(*), count(DISTINCT ds) FROM dws_user_order_1d
    UNION ALL SELECT 'dws_user_order_td', count(*), count(DISTINCT ds) FROM dws_user_order_td
    UNION ALL SELECT 'dws_user_payment_1d', count(*), count(DISTINCT ds) FROM dws_user_payment_1d
    UNION ALL SELECT 'dws_user_sku_order_1d', count(*), count(DISTINCT ds) FROM dws_user_sku_order_1d
    UNION ALL SELECT 'dws_user_sku_order_nd', count(*), count(DISTINCT ds) FROM dws_user_sku_order_nd
    UNION ALL SELECT 'dws_visitor_page_view_1d', count(*), count(DISTINCT ds) FROM dws_visitor_page_view_1d
    UNION ALL SELECT 'ads_continuous_order_users', count(*), count(DISTINCT ds) FROM ads_continuous_order_users
    UNION ALL SELECT 'ads_coupon_stats', count(*), count(DISTINCT ds) FROM ads_coupon_stats
    UNION ALL SELECT 'ads_new_order_user_stats', count(*), count(DISTINCT ds) FROM ads_new_order_user_stats
    UNION ALL SELECT 'ads_order_by_province', count(*), count(DISTINCT ds) FROM ads_order_by_province
    UNION ALL SELECT 'ads_order_stats_by_brand', count(*), count(DISTINCT ds) FROM ads_order_stats_by_brand
    UNION ALL SELECT 'ads_order_stats_by_category', count(*), count(DISTINCT ds) FROM ads_order_stats_by_category
    UNION ALL SELECT 'ads_order_to_pay_interval', count(*), count(DISTINCT ds) FROM ads_order_to_pay_interval
    UNION ALL SELECT 'ads_page_path', count(*), count(DISTINCT ds) FROM ads_page_path
    UNION ALL SELECT 'ads_repeat_purchase_by_brand', count(*), count(DISTINCT ds) FROM ads_repeat_purchase_by_brand
    UNION ALL SELECT 'ads_sku_cart_top_three_by_category', count(*), count(DISTINCT ds)
              FROM ads_sku_cart_top_three_by_category
    UNION ALL SELECT 'ads_sku_favor_top_three_by_brand', count(*), count(DISTINCT ds)
              FROM ads_sku_favor_top_three_by_brand
    UNION ALL SELECT 'ads_traffic_by_channel', count(*), count(DISTINCT ds) FROM ads_traffic_by_channel
    UNION ALL SELECT 'ads_user_action_funnel', count(*), count(DISTINCT ds) FROM ads_user_action_funnel
    UNION ALL SELECT 'ads_user_change', count(*), count(DISTINCT ds) FROM ads_user_change
    UNION ALL SELECT 'ads_user_retention', count(*), count(DISTINCT ds) FROM ads_user_retention
    UNION ALL SELECT 'ads_user_stats', count(*), count(DISTINCT ds) FROM ads_user_stats
) AS counts(job, row_count, partition_count)
