-- uses: missing_page_rows, requested_codes
SELECT * EXCLUDE (versions), 'stored' AS origin FROM compact_history
UNION ALL
SELECT *, 'page' FROM missing_page_rows SEMI JOIN requested_codes USING (stock_id)
