-- uses: dwd_cart_snapshot, product_labels
SELECT ds, COLUMNS('^category'), sku_id, sku_name, cart_num, (rank() OVER by_units)::INT AS rk
FROM (SELECT ds, sku_id, sum(sku_num)::BIGINT AS cart_num FROM dwd_cart_snapshot GROUP BY ALL)
LEFT JOIN product_labels USING (sku_id)
WINDOW by_units AS (PARTITION BY category1_id, category2_id, category3_id ORDER BY cart_num DESC NULLS LAST)
QUALIFY rk <= 3
