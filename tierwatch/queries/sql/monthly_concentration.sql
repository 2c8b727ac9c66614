-- uses: history_profile
WITH months AS (
    SELECT stock_id, date_trunc('month', data_date)::DATE AS month_start, count(*)::INT AS date_count,
           first(pct_100 ORDER BY data_date) AS first_pct, last(pct_100 ORDER BY data_date) AS last_pct,
           max(pct_100) AS high_pct, min(pct_100) AS low_pct, round(sum(pct_100), 2) / count(*) AS mean_pct,
           last(total_holders ORDER BY data_date) AS last_holders
    FROM history_profile
    GROUP BY ALL)
SELECT m.*, round(m.last_pct - p.last_pct, 2) AS month_change
FROM months m LEFT JOIN months p ON p.stock_id = m.stock_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
