-- uses: page_yields
SELECT stock_id, max(data_date) AS newest_asked, max(data_date) FILTER (row_count > 0) AS newest_received,
       last(row_count = 0 ORDER BY fetched_us, page_id) AS last_fetch_failed
FROM page_yields
WHERE stock_id IS NOT NULL
GROUP BY stock_id
