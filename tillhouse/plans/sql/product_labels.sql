-- What summaries and reports show about a product.
-- uses: dim_sku
SELECT id AS sku_id, sku_name, category1_id, category1_name, category2_id, category2_name,
       category3_id, category3_name, tm_id, tm_name
FROM dim_sku
