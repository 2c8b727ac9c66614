-- uses: exact_profile
SELECT stock_id, (min(pct_400) - 2)::DOUBLE AS range_low, (max(pct_100) + 2)::DOUBLE AS range_high,
       min(data_date) AS first_date, max(data_date) AS last_date
FROM exact_profile
GROUP BY stock_id
