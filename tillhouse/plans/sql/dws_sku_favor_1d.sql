-- uses: dwd_favor_add, product_labels
SELECT sku_id, p.* EXCLUDE (sku_id), count(*) AS favor_add_count_1d, ds
FROM dwd_favor_add
LEFT JOIN product_labels p USING (sku_id)
GROUP BY ALL
