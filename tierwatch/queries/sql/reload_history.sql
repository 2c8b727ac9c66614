-- uses: newest_page_rows, extract_calendar, compact_history, requested_codes
WITH candidates AS (
    SELECT * EXCLUDE (versions), false AS incoming FROM compact_history
    UNION ALL
    SELECT * EXCLUDE (page_id), true FROM newest_page_rows SEMI JOIN requested_codes USING (stock_id)
    WHERE data_date IN (SELECT offered_date FROM extract_calendar))
SELECT * EXCLUDE (incoming),
       CASE WHEN bool_and(incoming) OVER w THEN 'inserted'
            WHEN count(DISTINCT (seq_no, holders, shares, pct)::VARCHAR) OVER w > 1 THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM candidates
WINDOW w AS (PARTITION BY stock_id, data_date, level_label)
QUALIFY incoming = max(incoming) OVER w
