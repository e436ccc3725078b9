WITH compared AS (
    SELECT coalesce(o.id, n.id) AS sku_id,
           CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
           concat_ws(',',
               if(o.category3_id IS DISTINCT FROM n.category3_id, 'category3_id', NULL),
               if(o.create_time IS DISTINCT FROM n.create_time, 'create_time', NULL),
               if(o.is_sale IS DISTINCT FROM n.is_sale, 'is_sale', NULL),
               if(o.price IS DISTINCT FROM n.price, 'price', NULL),
               if(o.sku_desc IS DISTINCT FROM n.sku_desc, 'sku_desc', NULL),
               if(o.sku_name IS DISTINCT FROM n.sku_name, 'sku_name', NULL),
               if(o.spu_id IS DISTINCT FROM n.spu_id, 'spu_id', NULL),
               if(o.tm_id IS DISTINCT FROM n.tm_id, 'tm_id', NULL),
               if(o.weight IS DISTINCT FROM n.weight, 'weight', NULL)) AS differing,
           o.price AS old_price, n.price AS new_price
    FROM (FROM ods_sku_info WHERE ds = '20250624') o
    FULL JOIN (FROM ods_sku_info WHERE ds = '20250625') n ON n.id = o.id
)
SELECT sku_id, change_type, if(change_type = 'changed', differing, NULL) AS changed_columns, old_price, new_price
FROM compared
WHERE change_type <> 'changed' OR differing <> ''
