-- uses: distinct_requests, concentration_trend
WITH asked AS (
    SELECT request_id, stock_id, coalesce(wanted_date, make_timestamp(requested_us)::DATE) AS asof_date
    FROM distinct_requests)
SELECT a.*, t.data_date, (a.asof_date - t.data_date)::INT AS age_days, t.pct_100, t.pct_400, t.pct_1000
FROM asked a
LEFT JOIN concentration_trend t ON t.stock_id = a.stock_id AND t.data_date <= a.asof_date AND t.pct_100 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY t.data_date DESC) = 1
