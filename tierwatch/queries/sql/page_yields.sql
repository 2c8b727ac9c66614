-- Each page with its number of rows, and of distinct bucket labels among them.
-- uses: extract_table_rows
SELECT page_id, p.stock_id, p.data_date, fetched_us, count(row_no) AS row_count,
       count(DISTINCT level_label) FILTER (
           NOT regexp_matches(regexp_replace(level_label, '[\t-\r\x{85}\pZ]', '', 'g'), '合計|調整')) AS buckets
FROM distinct_pages p LEFT JOIN extract_table_rows USING (page_id)
GROUP BY ALL
