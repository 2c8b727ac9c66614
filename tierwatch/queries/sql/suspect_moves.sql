-- uses: change_report_backfill
SELECT r.stock_id, r.data_date, r.rank_no, r.diff_100, p.total_shares AS total_prev, c.total_shares AS total_curr,
       CASE WHEN coalesce(total_prev, 0) <= 0 OR coalesce(total_curr, 0) <= 0 THEN 'bad_total'
            WHEN p.shares_100 > total_prev OR c.shares_100 > total_curr THEN 'over_100'
            WHEN 100 * abs(total_curr - total_prev) >= total_prev THEN 'capital_change' END AS reason
FROM change_report_backfill r
JOIN market_concentration c ON c.stock_id = r.stock_id AND c.data_date = r.data_date
JOIN market_concentration p ON p.stock_id = r.stock_id AND p.data_date = r.prev_date
WHERE reason IS NOT NULL
