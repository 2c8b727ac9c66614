-- uses: merged_snapshots, security_names
WITH dates AS (
    SELECT data_date AS curr_date, lag(data_date) OVER (ORDER BY data_date) AS prev_date
    FROM merged_snapshots GROUP BY data_date ORDER BY data_date DESC LIMIT 1),
percents AS (
    SELECT stock_id, data_date, nullif(first(shares ORDER BY row_id) FILTER (level_no = 17), 0) AS total,
           coalesce(100 * sum(shares) FILTER (level_no BETWEEN 10 AND 15) / total, 0) AS pct_100,
           coalesce(100 * sum(shares) FILTER (level_no BETWEEN 12 AND 15) / total, 0) AS pct_400,
           coalesce(100 * sum(shares) FILTER (level_no = 15) / total, 0) AS pct_1000
    FROM merged_snapshots
    WHERE level_no BETWEEN 10 AND 15 OR level_no = 17
    GROUP BY stock_id, data_date)
SELECT curr_date, prev_date, c.stock_id, n.stock_name,
       row_number() OVER (ORDER BY c.pct_100 - p.pct_100 DESC NULLS LAST, c.stock_id) AS rank_no,
       c.pct_100 AS pct_100_curr, c.pct_400 AS pct_400_curr, c.pct_1000 AS pct_1000_curr,
       p.pct_100 AS pct_100_prev, p.pct_400 AS pct_400_prev, p.pct_1000 AS pct_1000_prev,
       c.pct_100 - p.pct_100 AS diff_100, c.pct_400 - p.pct_400 AS diff_400, c.pct_1000 - p.pct_1000 AS diff_1000
FROM percents c
JOIN dates ON c.data_date = curr_date AND prev_date IS NOT NULL
JOIN security_names n ON n.stock_id = c.stock_id
LEFT JOIN percents p ON p.stock_id = c.stock_id AND p.data_date = prev_date
