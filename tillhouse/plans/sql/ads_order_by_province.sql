-- uses: windowed_lines
SELECT '2025-06-25' AS ds, recent_days, province_id, province_name, area_code, iso_code, iso_3166_2,
       count(DISTINCT (date_id, order_id)) FILTER (counted) AS order_count,
       sum(if(counted, split_total_amount, 0)) AS order_total_amount
FROM windowed_lines
GROUP BY ALL
