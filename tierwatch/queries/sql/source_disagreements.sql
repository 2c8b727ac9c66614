-- uses: typed_snapshots, typed_history, bucket_labels
WITH s AS (
    FROM typed_snapshots WHERE level_no BETWEEN 1 AND 15 OR level_no = 17
    QUALIFY row_id = min(row_id) OVER (PARTITION BY stock_id, data_date, level_no)),
h AS (
    SELECT t.*, level_no FROM typed_history t JOIN bucket_labels l ON l.level_label IS NOT DISTINCT FROM t.level_label
    WHERE level_no BETWEEN 1 AND 15 OR level_no = 17
    QUALIFY row_id = max(row_id) OVER (PARTITION BY stock_id, data_date, level_no)),
compared AS (
    SELECT stock_id, data_date, level_no,
           CASE WHEN h.row_id IS NULL THEN 'only_snapshot' WHEN s.row_id IS NULL THEN 'only_history'
                WHEN (s.holders, s.shares) IS DISTINCT FROM (h.holders, h.shares) THEN 'differs' END AS finding,
           s.holders AS snapshot_holders, h.holders AS history_holders,
           s.shares AS snapshot_shares, h.shares AS history_shares
    FROM s FULL JOIN h USING (stock_id, data_date, level_no))
SELECT * FROM compared SEMI JOIN s USING (stock_id, data_date) SEMI JOIN h USING (stock_id, data_date)
WHERE finding IS NOT NULL
