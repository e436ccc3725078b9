-- uses: dwd_trade_flow
SELECT order_date_id AS date_id, count(*) AS order_count,
       count(*) FILTER (order_id IN (SELECT order_id FROM ods_payment_info WHERE payment_status = '1602'))
           AS paid_count,
       count(finish_time) AS finished_count,
       count(*) FILTER (order_id IN (SELECT order_id FROM ods_order_status_log WHERE order_status = '1003'))
           AS cancelled_count,
       count(*) FILTER (order_id IN (SELECT order_id FROM ods_order_status_log WHERE order_status = '1005'))
           AS refund_asked_count,
       (sum(date_diff('second', order_time, payment_time)) // nullif(count(payment_time), 0))::BIGINT
           AS avg_seconds_to_pay,
       (sum(date_diff('second', order_time, finish_time)) // nullif(finished_count, 0))::BIGINT AS avg_seconds_to_finish
FROM dwd_trade_flow
GROUP BY order_date_id
