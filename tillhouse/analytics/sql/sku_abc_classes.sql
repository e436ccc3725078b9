WITH sold AS (
    SELECT sku_id, sum(split_total_amount) AS amount
    FROM ods_order_detail WHERE create_time::DATE BETWEEN DATE '2025-05-27' AND DATE '2025-06-25' GROUP BY sku_id
), products AS (
    SELECT sku_id, sku_name, greatest(coalesce(amount, 0), 0)::DECIMAL(16, 2) AS revenue
    FROM sold FULL JOIN (SELECT id AS sku_id, sku_name FROM ods_sku_info WHERE ds = '20250625') USING (sku_id)
), ranked AS (
    SELECT *, rank() OVER (ORDER BY revenue DESC) AS rk, sum(revenue) OVER (ORDER BY revenue DESC) AS down_to_here,
           sum(revenue) OVER (PARTITION BY revenue) AS of_equals, sum(revenue) OVER () AS total
    FROM products
)
SELECT sku_id, sku_name, revenue, rk, down_to_here::DOUBLE / nullif(total, 0) AS cumulative_share,
       CASE WHEN revenue = 0 THEN 'none'
            WHEN 100 * (down_to_here - of_equals) < 80 * total THEN 'A'
            WHEN 100 * (down_to_here - of_equals) < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
