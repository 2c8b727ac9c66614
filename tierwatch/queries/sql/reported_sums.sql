-- Published percents and holders summed per tier, before capping and nesting.
-- uses: typed_history, bucket_labels
WITH observations AS (
    SELECT DISTINCT stock_id, data_date, h.level_label, lower_bound,
           coalesce(holders, 0) AS holders, coalesce(pct, 0) AS pct
    FROM typed_history h JOIN bucket_labels l ON l.level_label IS NOT DISTINCT FROM h.level_label
    WHERE kind NOT IN ('total', 'adjustment'))
SELECT stock_id, data_date,
       sum(pct) FILTER (lower_bound >= 100001) AS p100, sum(holders) FILTER (lower_bound >= 100001) AS h100,
       sum(pct) FILTER (lower_bound >= 400001) AS p400, sum(holders) FILTER (lower_bound >= 400001) AS h400,
       sum(pct) FILTER (lower_bound >= 1000001) AS p1000, sum(holders) FILTER (lower_bound >= 1000001) AS h1000,
       sum(holders)::BIGINT AS total_holders
FROM observations
GROUP BY ALL
HAVING max(lower_bound) >= 100001
