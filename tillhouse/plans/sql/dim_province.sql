-- uses: base
SELECT p.id, p.name AS province_name, p.area_code, p.iso_code, p.iso_3166_2,
       p.parent_id AS region_id, r.name AS region_name, '2025-06-25' AS ds
FROM base p
LEFT JOIN base r ON r.kind = 'base_region' AND r.id = p.parent_id
WHERE p.kind = 'base_province'
