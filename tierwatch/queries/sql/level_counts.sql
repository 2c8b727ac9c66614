-- The first stored row of each of the levels 1 to 15, with unreadable and negative counts as 0.
-- uses: typed_snapshots
SELECT stock_id, data_date, level_no, greatest(coalesce(holders, 0), 0) AS holders,
       greatest(coalesce(shares, 0), 0) AS shares
FROM typed_snapshots
WHERE level_no BETWEEN 1 AND 15
QUALIFY row_id = min(row_id) OVER (PARTITION BY stock_id, data_date, level_no)
