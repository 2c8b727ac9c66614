-- uses: distinct_requests, page_yields
SELECT request_id, page_id, (fetched_us - requested_us) // 1000000 AS wait_seconds
FROM distinct_requests r
LEFT JOIN page_yields p ON p.stock_id = r.stock_id AND p.data_date = r.wanted_date AND p.row_count > 0
                       AND fetched_us - requested_us BETWEEN 0 AND 86400000000
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_us, page_id) = 1
