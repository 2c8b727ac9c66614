-- uses: typed_snapshots
WITH used AS (
    SELECT *, max(shares) FILTER (level_no = 17) OVER (PARTITION BY stock_id, data_date) AS total
    FROM typed_snapshots LEFT JOIN holding_levels USING (level_no)
    WHERE level_no BETWEEN 1 AND 15 OR level_no = 17),
levels AS (
    SELECT stock_id, data_date, level_no, count(*) AS copies,
           bool_or(holders IS NULL OR shares IS NULL OR pct IS NULL) AS unreadable
    FROM used GROUP BY ALL),
form AS (
    SELECT stock_id, data_date, unnest(['missing_level', 'repeated_level', 'unreadable']) AS check_name,
           unnest([16 - count(*), count(*) FILTER (copies > 1), count(*) FILTER (unreadable)]) AS amount
    FROM levels GROUP BY stock_id, data_date),
figures AS (
    SELECT stock_id, data_date, unnest(['holders_sum', 'shares_sum', 'pct', 'bounds']) AS check_name,
           unnest([sum(holders) FILTER (level_no = 17) - sum(holders) FILTER (level_no < 17),
                   sum(shares) FILTER (level_no = 17) - sum(shares) FILTER (level_no < 17),
                   count(*) FILTER (total > 0 AND (pct * 100)::HUGEINT <> shares::HUGEINT * 10000 // nullif(total, 0)),
                   count(*) FILTER (shares < holders::HUGEINT * min_shares OR shares > holders::HUGEINT * max_shares)
           ])::BIGINT AS amount
    FROM used ANTI JOIN (FROM form WHERE amount <> 0) USING (stock_id, data_date)
    GROUP BY stock_id, data_date)
SELECT * FROM (FROM form UNION ALL FROM figures) WHERE amount <> 0
