-- uses: typed_history
WITH held AS (SELECT DISTINCT stock_id, data_date, dense_rank() OVER (ORDER BY data_date) AS n FROM typed_history),
gaps AS (SELECT *, n - lag(n) OVER (PARTITION BY stock_id ORDER BY n) - 1 AS gap FROM held),
runs AS (SELECT *, count(nullif(gap, 0)) OVER (PARTITION BY stock_id ORDER BY n) AS run FROM gaps)
SELECT stock_id, min(data_date) AS first_date, max(data_date) AS last_date, count(*)::INT AS date_count,
       first(gap ORDER BY n)::INT AS gap_before
FROM runs
GROUP BY stock_id, run
