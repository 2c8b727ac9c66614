-- uses: typed_snapshots
SELECT stock_id, data_date,
       coalesce(sum(shares) FILTER (level_no BETWEEN 10 AND 15), 0)::BIGINT AS shares_100,
       coalesce(sum(shares) FILTER (level_no BETWEEN 12 AND 15), 0)::BIGINT AS shares_400,
       coalesce(sum(shares) FILTER (level_no = 15), 0)::BIGINT AS shares_1000,
       first(coalesce(shares, 0) ORDER BY row_id) FILTER (level_no = 17) AS total_shares,
       coalesce(100 * shares_100 / nullif(total_shares, 0), 0) AS pct_100,
       coalesce(100 * shares_400 / nullif(total_shares, 0), 0) AS pct_400,
       coalesce(100 * shares_1000 / nullif(total_shares, 0), 0) AS pct_1000
FROM typed_snapshots
WHERE level_no BETWEEN 10 AND 15 OR level_no = 17
GROUP BY stock_id, data_date
