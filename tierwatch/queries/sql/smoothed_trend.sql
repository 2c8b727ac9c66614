-- uses: history_profile
WITH RECURSIVE numbered AS (
    SELECT stock_id, data_date, pct_100, row_number() OVER w AS n,
           0.5 ** ((data_date - lag(data_date) OVER w) / 28) AS kept
    FROM history_profile WINDOW w AS (PARTITION BY stock_id ORDER BY data_date)),
walk AS (
    SELECT n, stock_id, data_date, pct_100, pct_100 AS smoothed, NULL::DOUBLE AS surprise FROM numbered WHERE n = 1
    UNION ALL
    SELECT c.n, c.stock_id, c.data_date, c.pct_100, kept * smoothed + (1 - kept) * c.pct_100,
           round(c.pct_100 - smoothed, 6)
    FROM walk p JOIN numbered c ON c.stock_id = p.stock_id AND c.n = p.n + 1)
SELECT * EXCLUDE (n) FROM walk
