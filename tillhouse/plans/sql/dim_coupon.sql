-- uses: base, dictionary
SELECT c.id, c.name AS coupon_name, c.type_code AS coupon_type_code, t.name AS coupon_type_name,
       c.condition_amount, c.condition_num, c.parent_id AS activity_id, c.benefit_amount, c.benefit_discount,
       CASE c.type_code
           WHEN '3201' THEN format('满{}元减{}元', c.condition_amount::VARCHAR, c.benefit_amount::VARCHAR)
           WHEN '3202' THEN format('满{}件打{} 折', c.condition_num, c.benefit_discount::VARCHAR)
           WHEN '3203' THEN format('减{}元', c.benefit_amount::VARCHAR)
       END AS benefit_rule,
       c.create_time, c.range_type AS range_type_code, r.name AS range_type_name, c.limit_num, c.taken_count,
       c.start_time, c.end_time, c.operate_time, c.expire_time, '2025-06-25' AS ds
FROM base c
LEFT JOIN dictionary t ON t.parent_code = '32' AND t.dic_code = c.type_code
LEFT JOIN dictionary r ON r.parent_code = '33' AND r.dic_code = c.range_type
WHERE c.kind = 'coupon_info'
