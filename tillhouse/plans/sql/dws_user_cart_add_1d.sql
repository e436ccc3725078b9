-- uses: dwd_cart_add
SELECT user_id, count(*) AS cart_add_count_1d, sum(sku_num)::BIGINT AS cart_add_num_1d, ds
FROM dwd_cart_add
GROUP BY ALL
