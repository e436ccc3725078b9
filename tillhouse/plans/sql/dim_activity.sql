-- uses: base, dictionary
SELECT r.id AS rule_id, a.id AS activity_id, a.name AS activity_name, r.type_code, d.name AS type_name,
       a.description AS activity_desc, a.start_time, a.end_time, a.create_time,
       r.condition_amount, r.condition_num, r.benefit_amount, r.benefit_discount,
       CASE r.type_code
           WHEN '3101' THEN format('满{}元减{}元', r.condition_amount::VARCHAR, r.benefit_amount::VARCHAR)
           WHEN '3102' THEN format('满{}件打{} 折', r.condition_num, r.benefit_discount::VARCHAR)
           WHEN '3103' THEN format('打{}折', r.benefit_discount::VARCHAR)
       END AS benefit_rule,
       r.benefit_level, '2025-06-25' AS ds
FROM base r
LEFT JOIN base a ON a.kind = 'activity_info' AND a.id = r.parent_id
LEFT JOIN dictionary d ON d.parent_code = '31' AND d.dic_code = r.type_code
WHERE r.kind = 'activity_rule'
