-- uses: dim_province
SELECT o.create_time::DATE::VARCHAR AS date_id, o.province_id, p.province_name, p.region_name,
       count(*) AS order_count, sum(o.total_amount) AS total_amount
FROM ods_order_info o
LEFT JOIN dim_province p ON p.id = o.province_id
GROUP BY ALL
