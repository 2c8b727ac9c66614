-- uses: change_report_backfill
WITH moves AS (
    SELECT data_date, prev_date, stock_id, unnest([100, 400, 1000]) AS tier,
           round(unnest([diff_100, diff_400, diff_1000]), 6) AS diff
    FROM change_report_backfill),
boards AS (
    SELECT *, if(diff > 0, 'gain', 'loss') AS side,
           row_number() OVER (PARTITION BY data_date, tier, diff > 0 ORDER BY abs(diff) DESC, stock_id)::INT AS rank_no
    FROM moves WHERE diff <> 0 QUALIFY rank_no <= 10)
SELECT b.data_date, b.tier, b.side, b.rank_no, b.stock_id, b.diff, p.stock_id IS NULL AS is_new
FROM boards b
LEFT JOIN boards p ON p.data_date = b.prev_date AND p.tier = b.tier AND p.side = b.side AND p.stock_id = b.stock_id
