-- uses: change_report
SELECT (row_number() OVER (ORDER BY diff_400 DESC NULLS LAST, stock_id))::INT AS rank_no, stock_id, stock_name,
       pct_400_prev AS pct_prev, pct_400_curr AS pct_curr, diff_400 AS diff
FROM change_report
ORDER BY 1
LIMIT 10
