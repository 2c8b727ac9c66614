-- The change of each 100-lot trend since the market's previous date.
-- uses: concentration_trend, snapshot_calendar
SELECT c.stock_id, c.data_date, d.prev_date, d.recency, p.pct_100 AS pct_prev, c.pct_100 AS pct_curr,
       round(c.pct_100 - p.pct_100, 6) AS pct_change
FROM concentration_trend c
JOIN snapshot_calendar d ON d.data_date = c.data_date
JOIN concentration_trend p ON p.stock_id = c.stock_id AND p.data_date = d.prev_date
WHERE pct_change IS NOT NULL
