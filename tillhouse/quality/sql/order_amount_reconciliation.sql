WITH headers AS (
    SELECT id AS order_id, total_amount AS header_amount, true AS has_header FROM ods_order_info
), line_sums AS (
    SELECT order_id, sum(split_total_amount) AS line_amount, true AS has_lines FROM ods_order_detail GROUP BY order_id
), payment_sums AS (
    SELECT order_id, sum(total_amount) AS paid_amount, true AS is_paid
    FROM ods_payment_info
    WHERE payment_status = '1602'
    GROUP BY order_id
)
SELECT order_id, header_amount, line_amount, paid_amount,
       CASE WHEN has_header IS NULL THEN 'no_header'
            WHEN has_lines IS NULL THEN 'no_lines'
            WHEN line_amount IS DISTINCT FROM header_amount THEN 'lines_differ'
            WHEN is_paid AND paid_amount IS DISTINCT FROM header_amount THEN 'payment_differs'
       END AS problem
FROM headers
FULL JOIN line_sums USING (order_id)
FULL JOIN payment_sums USING (order_id)
WHERE problem IS NOT NULL
