-- Streaming the log ends in the same table as loading it at once.
-- uses: dwd_page_view
SELECT * FROM dwd_page_view
