-- uses: level_counts
WITH parts AS (
    SELECT *, holders / sum(holders) OVER whole AS h, shares / sum(shares) OVER whole AS s,
           (sum(shares) OVER upwards - shares) / sum(shares) OVER whole AS c,
           2 * sum(holders) OVER upwards >= sum(holders) OVER whole AS past_half
    FROM level_counts
    WHERE holders > 0 AND shares > 0
    WINDOW whole AS (PARTITION BY stock_id, data_date), upwards AS (PARTITION BY stock_id, data_date ORDER BY level_no))
SELECT stock_id, data_date, 1 - sum(h * (2 * c + s)) AS gini, 1 / sum(s * s / holders) AS effective_holders,
       min(level_no) FILTER (past_half) AS median_level
FROM parts
GROUP BY ALL
