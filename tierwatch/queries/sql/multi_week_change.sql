-- uses: concentration_trend, snapshot_calendar, security_names
WITH spans AS (
    SELECT weeks, newest.data_date AS newest_date, max(base.data_date) AS base_date
    FROM (VALUES (4), (13), (26)) horizons(weeks)
    JOIN snapshot_calendar newest ON newest.recency = 1
    JOIN snapshot_calendar base ON newest.data_date - base.data_date >= 7 * weeks
    GROUP BY ALL),
moves AS (
    SELECT weeks, c.stock_id, base_date, round(c.pct_100 - b.pct_100, 6) AS diff_100,
           round(c.pct_400 - b.pct_400, 6) AS diff_400, round(c.pct_1000 - b.pct_1000, 6) AS diff_1000
    FROM spans
    JOIN concentration_trend c ON c.data_date = newest_date
    JOIN security_names n ON n.stock_id = c.stock_id
    LEFT JOIN concentration_trend b ON b.stock_id = c.stock_id AND b.data_date = base_date)
SELECT *, row_number() OVER (PARTITION BY weeks ORDER BY diff_100 DESC NULLS LAST, stock_id) AS rank_no FROM moves
