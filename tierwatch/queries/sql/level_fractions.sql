-- All 15 levels of each distribution that has shares, with their fraction of them.
-- uses: level_counts
WITH totals AS (SELECT stock_id, data_date, sum(shares) AS total FROM level_counts GROUP BY ALL HAVING total > 0)
SELECT stock_id, data_date, level_no, coalesce(shares, 0) / total AS fraction
FROM (SELECT *, unnest(range(1, 16))::INT AS level_no FROM totals)
LEFT JOIN level_counts USING (stock_id, data_date, level_no)
