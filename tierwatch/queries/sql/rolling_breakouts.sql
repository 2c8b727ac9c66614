-- uses: history_profile
SELECT c.stock_id, c.data_date, c.pct_100, count(p.pct_100)::INT AS prior_count,
       round(sum(p.pct_100), 2) / prior_count AS prior_mean, max(p.pct_100) AS prior_high, min(p.pct_100) AS prior_low,
       CASE WHEN prior_count < 8 THEN NULL WHEN c.pct_100 > prior_high THEN 'high'
            WHEN c.pct_100 < prior_low THEN 'low' END AS breakout
FROM history_profile c
LEFT JOIN history_profile p ON p.stock_id = c.stock_id AND c.data_date - p.data_date BETWEEN 1 AND 91
GROUP BY c.stock_id, c.data_date, c.pct_100
