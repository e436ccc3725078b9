-- uses: base
WITH attribute_lists AS (
    SELECT sku_id,
           list(struct_pack(attr_id, value_id, attr_name, value_name) ORDER BY place)
               FILTER (kind = 'attr') AS attrs,
           list({sale_attr_id: attr_id, sale_attr_value_id: value_id,
                 sale_attr_name: attr_name, sale_attr_value_name: value_name} ORDER BY place)
               FILTER (kind = 'sale_attr') AS sale_attrs
    FROM (
        SELECT *, row_number() OVER (ORDER BY attr_id NULLS FIRST, value_id NULLS FIRST,
                                              attr_name NULLS FIRST, value_name NULLS FIRST) AS place
        FROM (SELECT DISTINCT * FROM ods_sku_attr_value WHERE ds = '20250625')
    )
    GROUP BY sku_id
)
SELECT s.id, s.price, s.sku_name, s.sku_desc, s.weight, s.is_sale, s.spu_id, line.name AS spu_name,
       s.category3_id, leaf.name AS category3_name, leaf.parent_id AS category2_id, branch.name AS category2_name,
       branch.parent_id AS category1_id, top.name AS category1_name, s.tm_id, mark.name AS tm_name,
       a.attrs, a.sale_attrs, s.create_time, '2025-06-25' AS ds
FROM ods_sku_info s
LEFT JOIN base line ON line.kind = 'spu_info' AND line.id = s.spu_id
LEFT JOIN base mark ON mark.kind = 'base_trademark' AND mark.id = s.tm_id
LEFT JOIN base leaf ON leaf.kind = 'base_category3' AND leaf.id = s.category3_id
LEFT JOIN base branch ON branch.kind = 'base_category2' AND branch.id = leaf.parent_id
LEFT JOIN base top ON top.kind = 'base_category1' AND top.id = branch.parent_id
LEFT JOIN attribute_lists a ON a.sku_id = s.id
WHERE s.ds = '20250625'
