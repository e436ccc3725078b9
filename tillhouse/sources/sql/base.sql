-- The small lookup sources as of the business date.
SELECT * FROM ods_base_info WHERE ds = '20250625'
