-- uses: feed_outcomes
SELECT stock_id, data_date, level_no, holders, shares, pct, year(data_date)::INT AS data_year
FROM feed_outcomes
WHERE outcome = 'kept'
