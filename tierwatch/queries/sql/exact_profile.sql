-- The history profile with its share percents still decimals.
-- uses: reported_sums
WITH capped AS (
    SELECT * REPLACE (if(p100 > 100, 100, p100) AS p100, if(p400 > 100, 100, p400) AS p400,
                      if(p1000 > 100, 100, p1000) AS p1000)
    FROM reported_sums),
nested AS (SELECT *, if(p400 < p1000, p1000, p400) AS pct_400 FROM capped)
SELECT stock_id, data_date, if(p100 < pct_400, pct_400, p100) AS pct_100, pct_400, p1000 AS pct_1000,
       coalesce(100 * h100 / nullif(total_holders, 0), 0) AS holder_pct_100,
       coalesce(100 * h400 / nullif(total_holders, 0), 0) AS holder_pct_400,
       coalesce(100 * h1000 / nullif(total_holders, 0), 0) AS holder_pct_1000, total_holders
FROM nested
