-- uses: history_profile
SELECT * FROM history_profile QUALIFY data_date = max(data_date) OVER (PARTITION BY stock_id)
