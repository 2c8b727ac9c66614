-- uses: parsed_feed
SELECT *, CASE
    WHEN reason IS NOT NULL THEN reason
    WHEN download_id < max(download_id) OVER (PARTITION BY reason, data_date) THEN 'superseded'
    WHEN stock_id LIKE 'Y%' THEN 'bond'
    WHEN level_no = 16 THEN 'adjustment'
    WHEN line_id < max(line_id) OVER (PARTITION BY reason, download_id, stock_id, data_date, level_no) THEN 'repeat'
    ELSE 'kept' END AS outcome
FROM parsed_feed
