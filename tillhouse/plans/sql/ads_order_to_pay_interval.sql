-- uses: dwd_trade_flow
SELECT '2025-06-25' AS ds,
       (sum(date_diff('second', order_time, payment_time)) // count(*))::BIGINT AS order_to_pay_interval_avg
FROM dwd_trade_flow
WHERE payment_date_id = '2025-06-25' AND (finish_date_id IS NULL OR finish_date_id = '2025-06-25')
