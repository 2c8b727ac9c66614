-- uses: missing_page_rows, change_report
SELECT h.* EXCLUDE (origin), rank_no::INT AS rank_no, origin
FROM (SELECT * EXCLUDE (versions), 'stored' AS origin FROM compact_history
      UNION ALL
      SELECT *, 'page' FROM missing_page_rows) h
JOIN change_report USING (stock_id)
WHERE rank_no <= 10
