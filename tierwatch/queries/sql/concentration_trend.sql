-- uses: typed_snapshots
WITH sums AS (
    SELECT stock_id, data_date,
           coalesce(sum(shares) FILTER (level_no BETWEEN 10 AND 15), 0) AS s100,
           coalesce(sum(shares) FILTER (level_no BETWEEN 12 AND 15), 0) AS s400,
           coalesce(sum(shares) FILTER (level_no = 15), 0) AS s1000,
           CASE WHEN bool_or(level_no = 17) THEN first(shares ORDER BY row_id) FILTER (level_no = 17)
                ELSE coalesce(sum(shares) FILTER (level_no <= 15), 0) END AS total
    FROM typed_snapshots
    GROUP BY ALL)
SELECT stock_id, data_date, 100 * s100 / total AS pct_100, 100 * s400 / total AS pct_400,
       100 * s1000 / total AS pct_1000
FROM sums
WHERE total IS DISTINCT FROM 0
