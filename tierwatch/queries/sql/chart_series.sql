-- uses: concentration_trend, history_profile, profile_status
SELECT 'trend' AS chart, stock_id, data_date, unnest(['pct_100', 'pct_400', 'pct_1000']) AS series,
       unnest([pct_100, pct_400, pct_1000]) AS series_value
FROM concentration_trend
UNION ALL
SELECT 'history', stock_id, data_date, unnest(['pct_100', 'pct_400', 'total_holders']),
       unnest([pct_100, pct_400, total_holders])
FROM history_profile JOIN profile_status USING (stock_id)
WHERE status = 'ok'
