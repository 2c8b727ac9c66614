-- uses: distinct_requests, history_profile
SELECT request_id, r.stock_id, wanted_date, p.stock_id IS NOT NULL AS found, p.* EXCLUDE (stock_id, data_date),
       round(pct_400 - pct_1000, 2) AS pct_400_to_999
FROM distinct_requests r LEFT JOIN history_profile p ON p.stock_id = r.stock_id AND p.data_date = r.wanted_date
