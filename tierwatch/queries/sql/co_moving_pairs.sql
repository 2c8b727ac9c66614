-- By brute force: the correlation of every two securities.
-- uses: weekly_changes
WITH active AS (SELECT stock_id FROM weekly_changes WHERE pct_change <> 0 GROUP BY stock_id HAVING count(*) >= 20),
filled AS (
    SELECT stock_id, data_date, coalesce(pct_change, 0) AS pct_change
    FROM active
    JOIN snapshot_calendar d ON d.prev_date IS NOT NULL
    LEFT JOIN weekly_changes USING (stock_id, data_date)),
ranks AS (
    SELECT *, rank() OVER (PARTITION BY stock_id ORDER BY pct_change)
              + (count(*) OVER (PARTITION BY stock_id, pct_change) - 1) / 2 AS mean_rank
    FROM filled
    QUALIFY min(pct_change) OVER (PARTITION BY stock_id) < max(pct_change) OVER (PARTITION BY stock_id))
SELECT a.stock_id AS stock_id_a, b.stock_id AS stock_id_b, round(corr(a.mean_rank, b.mean_rank), 6) AS correlation
FROM ranks a JOIN ranks b ON a.data_date = b.data_date AND a.stock_id < b.stock_id
GROUP BY ALL
HAVING correlation >= 0.9
