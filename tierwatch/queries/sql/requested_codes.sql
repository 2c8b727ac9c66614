-- uses: distinct_requests
SELECT DISTINCT stock_id FROM distinct_requests WHERE stock_id IS NOT NULL
