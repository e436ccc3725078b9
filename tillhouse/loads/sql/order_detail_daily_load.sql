-- Loading day by day ends in the same table as building it at once.
-- uses: dwd_order_detail
SELECT * FROM dwd_order_detail
