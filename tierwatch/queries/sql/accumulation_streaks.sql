-- uses: weekly_changes
WITH marked AS (
    SELECT *, (lag(recency) OVER w = recency + 1
               AND sign(lag(pct_change) OVER w) = sign(pct_change)) IS NOT TRUE AS starts
    FROM weekly_changes WINDOW w AS (PARTITION BY stock_id ORDER BY data_date)),
runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY stock_id ORDER BY data_date) AS run FROM marked)
SELECT stock_id, min(data_date) AS start_date, max(data_date) AS end_date,
       if(min(pct_change) > 0, 'up', 'down') AS direction, count(*)::INT AS change_count,
       round(sum(pct_change), 6) AS total_change, min(recency) = 1 AS is_open
FROM runs
WHERE pct_change <> 0
GROUP BY stock_id, run
HAVING count(*) >= 3
