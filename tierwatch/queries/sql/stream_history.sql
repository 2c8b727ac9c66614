-- uses: newest_page_rows, compact_history
SELECT *
FROM (SELECT * EXCLUDE (versions), NULL::BIGINT AS page_id FROM compact_history UNION ALL FROM newest_page_rows)
QUALIFY row_number() OVER (PARTITION BY stock_id, data_date, level_label ORDER BY page_id NULLS LAST) = 1
