-- uses: user_order_td_increment
SELECT * FROM user_order_td_increment WHERE ds = '2025-06-25'
