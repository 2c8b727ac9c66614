-- uses: weekly_changes
WITH medians AS (
    SELECT stock_id, median(pct_change) AS median_change FROM weekly_changes GROUP BY ALL HAVING count(*) >= 12),
spreads AS (
    SELECT stock_id, median_change, median(abs(pct_change - median_change)) AS spread
    FROM weekly_changes JOIN medians USING (stock_id) GROUP BY ALL)
SELECT stock_id, data_date, pct_change, median_change, spread, (pct_change - median_change) / spread AS score
FROM weekly_changes JOIN spreads USING (stock_id)
WHERE spread <> 0 AND abs(round(score, 6)) > 5
