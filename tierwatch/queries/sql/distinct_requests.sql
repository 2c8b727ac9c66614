-- Each request once, with its code trimmed.
SELECT DISTINCT request_id, epoch_us(requested_at) AS requested_us, $code(stock_id) AS stock_id, wanted_date
FROM watch_requests
