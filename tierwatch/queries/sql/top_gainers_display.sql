-- uses: change_report
SELECT rank_no::INT AS rank_no, stock_id, stock_name, printf('%.2f%%', pct_100_prev) AS prev_text,
       printf('%.2f%%', pct_100_curr) AS curr_text, printf('%.2f%%', diff_100) AS diff_text
FROM change_report
WHERE rank_no <= 20
