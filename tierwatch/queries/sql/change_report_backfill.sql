-- uses: market_concentration, snapshot_calendar, security_names
SELECT c.data_date, d.prev_date, c.stock_id, n.stock_name,
       row_number() OVER (
           PARTITION BY c.data_date ORDER BY c.pct_100 - p.pct_100 DESC NULLS LAST, c.stock_id) AS rank_no,
       c.pct_100 AS pct_100_curr, c.pct_400 AS pct_400_curr, c.pct_1000 AS pct_1000_curr,
       p.pct_100 AS pct_100_prev, p.pct_400 AS pct_400_prev, p.pct_1000 AS pct_1000_prev,
       c.pct_100 - p.pct_100 AS diff_100, c.pct_400 - p.pct_400 AS diff_400, c.pct_1000 - p.pct_1000 AS diff_1000
FROM market_concentration c
JOIN snapshot_calendar d ON d.data_date = c.data_date AND d.prev_date IS NOT NULL
JOIN security_names n ON n.stock_id = c.stock_id
LEFT JOIN market_concentration p ON p.stock_id = c.stock_id AND p.data_date = d.prev_date
