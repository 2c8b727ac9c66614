-- uses: concentration_trend
SELECT *, ((SELECT max(data_date) FROM typed_snapshots) - data_date)::INT AS days_behind
FROM concentration_trend
QUALIFY data_date = max(data_date) OVER (PARTITION BY stock_id)
