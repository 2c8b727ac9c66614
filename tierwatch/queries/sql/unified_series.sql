-- uses: concentration_trend, history_profile
SELECT stock_id, data_date,
       CASE WHEN t.pct_100 IS NULL THEN 'history' WHEN h.pct_100 IS NULL THEN 'snapshot' ELSE 'both' END AS found_in,
       coalesce(t.pct_100, h.pct_100) AS pct_100, coalesce(t.pct_400, h.pct_400) AS pct_400,
       coalesce(t.pct_1000, h.pct_1000) AS pct_1000, round(t.pct_100 - h.pct_100, 6) AS gap_100
FROM (FROM concentration_trend WHERE pct_100 IS NOT NULL) t FULL JOIN history_profile h USING (stock_id, data_date)
