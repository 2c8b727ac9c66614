-- uses: level_counts
WITH points AS (
    SELECT stock_id, data_date, l.level_no, ln(l.min_shares) AS x, sum(holders) AS n
    FROM level_counts c JOIN holding_levels l ON l.level_no BETWEEN 9 AND 15 AND c.level_no >= l.level_no
    GROUP BY ALL
    HAVING n > 0)
SELECT stock_id, data_date, -regr_slope(ln(n), x) AS tail_exponent, corr(ln(n), x) ** 2 AS r_squared,
       count(*)::INT AS point_count
FROM points
GROUP BY ALL
HAVING count(*) >= 3 AND min(n) < max(n)
