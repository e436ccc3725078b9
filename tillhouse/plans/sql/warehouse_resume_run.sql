-- A stop and a restart leave no trace in the report.
-- uses: ads_order_stats_by_brand
SELECT * FROM ads_order_stats_by_brand
