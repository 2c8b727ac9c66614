-- uses: weekly_changes, security_names
WITH days AS (
    SELECT data_date, count(*) FILTER (pct_change > 0) AS risers, count(*) FILTER (pct_change < 0) AS fallers,
           count(*) FILTER (pct_change = 0) AS unchanged, median(pct_change) AS median_change
    FROM weekly_changes JOIN security_names USING (stock_id)
    GROUP BY data_date)
SELECT *, (sum(risers - fallers) OVER (ORDER BY data_date))::BIGINT AS breadth_line FROM days
