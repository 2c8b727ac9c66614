-- The page rows for offered dates that history lacks.
-- uses: newest_page_rows, extract_calendar, compact_history
SELECT * EXCLUDE (page_id)
FROM newest_page_rows ANTI JOIN compact_history USING (stock_id, data_date)
WHERE data_date IN (SELECT offered_date FROM extract_calendar)
