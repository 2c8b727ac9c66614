SELECT stock_id, first(stock_name ORDER BY line_id DESC) AS stock_name,
       count(*) AS line_count, count(DISTINCT stock_name) AS name_count
FROM (SELECT line_id, $code(stock_id) AS stock_id, stock_name FROM security_list)
WHERE stock_id IS NOT NULL
GROUP BY stock_id
