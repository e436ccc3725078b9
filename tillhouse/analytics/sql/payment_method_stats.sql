WITH attempts AS (
    SELECT *, payment_status = '1602' AS succeeded, payment_status = '1603' AS failed,
           callback_time <= max(callback_time) FILTER (payment_status = '1602') OVER (PARTITION BY order_id) AS saved
    FROM ods_payment_info
), names AS (
    SELECT dic_code, first(name ORDER BY id) AS name
    FROM ods_base_info WHERE ds = '20250625' AND kind = 'base_dic' AND parent_code = '11' GROUP BY dic_code
)
SELECT payment_type AS payment_type_code, name AS payment_type_name, count(*) AS attempt_count,
       count(*) FILTER (succeeded) AS success_count, count(*) FILTER (failed) AS failure_count,
       failure_count / nullif(success_count + failure_count, 0) AS failure_rate,
       coalesce(sum(total_amount) FILTER (succeeded), 0)::DECIMAL(16, 2) AS paid_amount,
       count(DISTINCT order_id) FILTER (failed) AS failed_order_count,
       count(DISTINCT order_id) FILTER (failed AND saved) AS recovered_order_count
FROM attempts LEFT JOIN names ON payment_type = dic_code
GROUP BY payment_type, name
