-- uses: dws_sku_favor_1d
SELECT ds, tm_id, tm_name, sku_id, sku_name, favor_add_count_1d, (rank() OVER by_favours)::INT AS rk
FROM dws_sku_favor_1d
WHERE ds = '2025-06-25'
WINDOW by_favours AS (PARTITION BY tm_id ORDER BY favor_add_count_1d DESC)
QUALIFY rk <= 3
