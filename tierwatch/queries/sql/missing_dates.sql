-- uses: requested_codes, extract_calendar, typed_history, distinct_pages
WITH pairs AS (
    SELECT stock_id, unnest((SELECT list(offered_date) FROM extract_calendar)) AS data_date FROM requested_codes)
SELECT *, EXISTS (FROM distinct_pages p WHERE p.stock_id = pairs.stock_id AND p.data_date = pairs.data_date) AS has_page
FROM pairs ANTI JOIN typed_history USING (stock_id, data_date)
