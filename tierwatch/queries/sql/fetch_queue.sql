-- uses: missing_dates, page_yields
WITH wanted AS (
    SELECT stock_id, data_date,
           (SELECT count(*) FROM distinct_requests r
            WHERE r.stock_id = m.stock_id AND r.wanted_date = m.data_date) AS requests,
           (SELECT count(*) FROM page_yields p WHERE p.stock_id = m.stock_id AND p.data_date = m.data_date) AS attempts
    FROM missing_dates m ANTI JOIN (FROM page_yields WHERE buckets >= 15) USING (stock_id, data_date))
SELECT *, row_number() OVER (ORDER BY requests DESC, attempts, data_date DESC, stock_id) AS queue_no FROM wanted
