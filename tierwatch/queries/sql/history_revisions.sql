-- uses: typed_history
SELECT row_id, lag(row_id) OVER w AS prev_row_id, stock_id, data_date, level_label,
       lag(holders) OVER w AS old_holders, holders AS new_holders, lag(shares) OVER w AS old_shares,
       shares AS new_shares, lag(pct) OVER w AS old_pct, pct AS new_pct
FROM typed_history
WINDOW w AS (PARTITION BY stock_id, data_date, level_label ORDER BY row_id)
QUALIFY prev_row_id IS NOT NULL AND (old_holders, old_shares, old_pct) IS DISTINCT FROM (holders, shares, pct)
