-- uses: base
SELECT id, pos_location, pos_type, promotion_type, create_time, operate_time, '2025-06-25' AS ds
FROM base
WHERE kind = 'promotion_pos'
