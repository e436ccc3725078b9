-- uses: traffic_daily_run
SELECT * FROM traffic_daily_run WHERE ds = '2025-06-25'
