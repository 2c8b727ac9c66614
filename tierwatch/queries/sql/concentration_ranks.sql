-- uses: concentration_trend, snapshot_calendar, security_names
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY data_date ORDER BY pct_1000 DESC) AS rank_no,
           100 * count(*) OVER (PARTITION BY data_date ORDER BY pct_1000)
               / count(*) OVER (PARTITION BY data_date) AS percentile
    FROM (SELECT data_date, stock_id, round(pct_1000, 6) AS pct_1000
          FROM concentration_trend JOIN security_names USING (stock_id) WHERE pct_1000 IS NOT NULL))
SELECT c.*, p.rank_no - c.rank_no AS places_gained
FROM ranked c
JOIN snapshot_calendar d ON d.data_date = c.data_date
LEFT JOIN ranked p ON p.stock_id = c.stock_id AND p.data_date = d.prev_date
