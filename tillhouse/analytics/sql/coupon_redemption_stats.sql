-- uses: dwd_order_detail, dim_coupon
WITH issued AS (
    SELECT coupon_id, count(*) AS issued, count(order_id) AS applied, count(used_time) AS used
    FROM ods_coupon_use
    GROUP BY coupon_id
), sold AS (
    SELECT coupon_id, sum(split_coupon_amount) AS discount, sum(split_total_amount) AS amount
    FROM dwd_order_detail
    WHERE id IN (SELECT order_detail_id FROM ods_order_detail_promo WHERE kind = 'coupon')
    GROUP BY coupon_id
)
SELECT coalesce(i.coupon_id, s.coupon_id) AS coupon_id, c.coupon_name, coalesce(issued, 0) AS issued_count,
       coalesce(applied, 0) AS applied_count, coalesce(used, 0) AS used_count, used / issued AS redemption_rate,
       coalesce(discount, 0) AS discount_amount, coalesce(amount, 0) AS order_amount
FROM issued i
FULL JOIN sold s ON s.coupon_id IS NOT DISTINCT FROM i.coupon_id
LEFT JOIN dim_coupon c ON c.id = coalesce(i.coupon_id, s.coupon_id)
