-- Each page once, with its code trimmed.
SELECT DISTINCT page_id, $code(stock_id) AS stock_id, data_date, epoch_us(fetched_at) AS fetched_us, html
FROM result_pages
