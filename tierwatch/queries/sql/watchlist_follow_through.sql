-- uses: change_report_backfill, concentration_trend
WITH moves AS (
    SELECT r.data_date, if(r.rank_no <= 10, 'watchlist', 'other') AS cohort, round(b.pct_100 - a.pct_100, 6) AS moved
    FROM change_report_backfill r
    JOIN snapshot_calendar d ON d.data_date = r.data_date
    JOIN snapshot_calendar later ON later.recency = d.recency - 4
    JOIN concentration_trend a ON a.stock_id = r.stock_id AND a.data_date = r.data_date
    JOIN concentration_trend b ON b.stock_id = r.stock_id AND b.data_date = later.data_date)
SELECT data_date, cohort, count(*) AS securities, count(*) FILTER (moved > 0) AS risers,
       avg(moved) AS mean_move, median(moved) AS median_move
FROM moves
WHERE moved IS NOT NULL
GROUP BY ALL
