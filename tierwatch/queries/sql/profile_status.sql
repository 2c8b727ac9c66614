-- uses: exact_profile
SELECT stock_id, count(*) AS date_count, if(sum(pct_100) = 0, 'all_zero', 'ok') AS status
FROM exact_profile
GROUP BY stock_id
