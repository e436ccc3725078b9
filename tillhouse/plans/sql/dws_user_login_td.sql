-- uses: user_login_td_increment
SELECT * FROM user_login_td_increment WHERE ds = '2025-06-25'
