-- uses: base
SELECT id, name AS refer_name, create_time, operate_time, '2025-06-25' AS ds
FROM base
WHERE kind = 'promotion_refer'
