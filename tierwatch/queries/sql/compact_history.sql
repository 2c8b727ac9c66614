-- uses: typed_history
SELECT * EXCLUDE (row_id), count(*) OVER w AS versions
FROM typed_history
WINDOW w AS (PARTITION BY stock_id, data_date, level_label)
QUALIFY row_id = max(row_id) OVER w
