-- uses: requested_codes, history_profile, profile_status
SELECT stock_id, p.* EXCLUDE (stock_id), coalesce(status, 'no_data') AS status
FROM requested_codes LEFT JOIN history_profile p USING (stock_id) LEFT JOIN profile_status USING (stock_id)
