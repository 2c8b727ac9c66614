-- The winning page row of each security, date and label.
-- uses: extract_table_rows
SELECT r.* EXCLUDE (page_id, row_no), page_id
FROM extract_table_rows r JOIN distinct_pages USING (page_id)
QUALIFY row_number() OVER (
    PARTITION BY r.stock_id, r.data_date, level_label ORDER BY fetched_us DESC, page_id DESC, row_no DESC) = 1
