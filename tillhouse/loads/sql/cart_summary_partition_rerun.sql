SELECT user_id, count(*) AS cart_add_count_1d, sum(sku_num)::BIGINT AS cart_add_num_1d, create_time::DATE::VARCHAR AS ds
FROM ods_cart_favor_info entry
WHERE kind = 'cart' AND (entry.ds <= '20250618' OR create_time::DATE = DATE '2025-06-18')
GROUP BY ALL
