-- uses: dim_date, dim_province
WITH placed AS (
    SELECT d.is_workday, p.region_id, o.province_id, o.user_id, o.total_amount
    FROM ods_order_info o
    LEFT JOIN (FROM dim_date QUALIFY id = min(id) OVER (PARTITION BY date_id)) d
        ON d.date_id::DATE = o.create_time::DATE
    LEFT JOIN dim_province p ON p.id = o.province_id
)
SELECT is_workday, area_level,
       if(area_level <> 'all', placed.region_id, NULL) AS region_id,
       if(area_level = 'province', placed.province_id, NULL) AS province_id,
       count(*) AS order_count, count(DISTINCT user_id) AS user_count, sum(total_amount) AS total_amount
FROM (SELECT *, unnest(['province', 'region', 'all']) AS area_level FROM placed) placed
GROUP BY ALL
