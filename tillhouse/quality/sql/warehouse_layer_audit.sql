-- A sound table holds exactly what follows from the rows that were loaded by the business date.
-- uses: page_views
WITH sides(is_stored, last_load) AS (VALUES (true, '20250625'), (false, '99999999')),
views AS (SELECT * FROM page_views JOIN sides ON replace(ds, '-', '') <= last_load),
lines AS (SELECT * FROM ods_order_detail JOIN sides ON ds <= last_load),
paid AS (
    SELECT is_stored, callback_time::DATE::VARCHAR AS day, split_total_amount, sku_num
    FROM lines JOIN ods_payment_info AS payments USING (order_id)
    WHERE payment_status = '1602' AND payments.ds <= last_load
),
users AS (
    SELECT is_stored, id AS user_id, arg_max(create_time, ds)::DATE::VARCHAR AS day
    FROM ods_user_info JOIN sides ON ds <= last_load GROUP BY is_stored, id
),
finishes AS (
    SELECT is_stored, order_id AS id, min(create_time)::DATE::VARCHAR AS day
    FROM ods_order_status_log JOIN sides ON ds <= last_load WHERE order_status = '1004' GROUP BY is_stored, order_id
),
terms(measure, is_stored, ds, term, table_name) AS (
    SELECT 'order_amount', is_stored, create_time::DATE::VARCHAR, split_total_amount,
           unnest(['dwd_order_detail', 'dws_province_order_1d', 'dws_user_order_1d', 'dws_user_sku_order_1d'])
    FROM lines
    UNION ALL
    SELECT 'order_lines', is_stored, create_time::DATE::VARCHAR, 1, unnest(['dwd_order_detail', 'dws_user_sku_order_1d'])
    FROM lines
    UNION ALL
    SELECT 'orders_with_lines', is_stored, day, 1, unnest(['dws_province_order_1d', 'dws_user_order_1d'])
    FROM (SELECT DISTINCT is_stored, create_time::DATE::VARCHAR AS day, order_id FROM lines)
    UNION ALL
    SELECT 'paid_amount', is_stored, day, split_total_amount, unnest(['dwd_pay_detail', 'dws_user_payment_1d']) FROM paid
    UNION ALL
    SELECT 'paid_units', is_stored, day, sku_num, unnest(['dwd_pay_detail', 'dws_user_payment_1d']) FROM paid
    UNION ALL
    SELECT 'paid_lines', is_stored, day, 1, 'dwd_pay_detail' FROM paid
    UNION ALL
    SELECT 'orders', is_stored, coalesce(day, '9999-12-31'), 1, 'dwd_trade_flow'
    FROM (SELECT is_stored, id FROM ods_order_info JOIN sides ON ds <= last_load) LEFT JOIN finishes USING (is_stored, id)
    UNION ALL
    SELECT 'cart_additions', is_stored, create_time::DATE::VARCHAR, 1, unnest(['dwd_cart_add', 'dws_user_cart_add_1d'])
    FROM ods_cart_favor_info JOIN sides ON ds <= last_load WHERE kind = 'cart'
    UNION ALL
    SELECT 'favourites', is_stored, create_time::DATE::VARCHAR, 1, unnest(['dwd_favor_add', 'dws_sku_favor_1d'])
    FROM ods_cart_favor_info JOIN sides ON ds <= last_load WHERE kind = 'favor'
    UNION ALL
    SELECT 'coupon_uses', is_stored, used_time::DATE::VARCHAR, 1, unnest(['dwd_coupon_used', 'dws_user_coupon_used_1d'])
    FROM ods_coupon_use JOIN sides ON ds <= last_load WHERE used_time IS NOT NULL
    UNION ALL
    SELECT 'page_views', is_stored, ds, 1,
           unnest(['dwd_page_view', 'dws_visitor_page_view_1d', 'dws_session_page_view_1d'])
    FROM views
    UNION ALL
    SELECT 'logins', is_stored, ds, 1, 'dwd_user_login'
    FROM (SELECT DISTINCT is_stored, ds, session_id FROM views WHERE user_id IS NOT NULL)
    UNION ALL
    SELECT 'sign_ups', is_stored, day, 1, 'dwd_user_register'
    FROM users LEFT JOIN (SELECT is_stored, user_id FROM views WHERE page_id = 'register') USING (is_stored, user_id)
)
SELECT measure, table_name, ds, coalesce(sum(term) FILTER (NOT is_stored), 0) AS source_total,
       coalesce(sum(term) FILTER (is_stored), 0) AS stored_total, source_total = stored_total AS agrees
FROM terms
GROUP BY measure, table_name, ds
