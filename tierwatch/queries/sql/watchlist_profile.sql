-- uses: change_report, history_profile, profile_status
SELECT stock_id, data_date, rank_no::INT AS rank_no, stock_name, p.* EXCLUDE (stock_id, data_date),
       coalesce(status, 'no_data') AS status
FROM change_report LEFT JOIN history_profile p USING (stock_id) LEFT JOIN profile_status USING (stock_id)
WHERE rank_no <= 10
