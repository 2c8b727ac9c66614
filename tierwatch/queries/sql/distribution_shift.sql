-- uses: level_fractions, snapshot_calendar
WITH moves AS (
    SELECT c.stock_id, c.data_date, c.level_no, round(100 * (c.fraction - p.fraction), 6) AS moved
    FROM level_fractions c
    JOIN snapshot_calendar d ON d.data_date = c.data_date
    JOIN level_fractions p ON p.stock_id = c.stock_id AND p.level_no = c.level_no AND p.data_date = d.prev_date)
SELECT stock_id, data_date, sum(abs(moved) ORDER BY level_no) / 2 AS moved_pct,
       first(level_no ORDER BY moved DESC, level_no) FILTER (moved > 0) AS gain_level,
       first(level_no ORDER BY moved, level_no) FILTER (moved < 0) AS loss_level
FROM moves
GROUP BY ALL
