-- uses: profile_status, security_names
SELECT stock_id, coalesce(date_count, 0) AS date_count, coalesce(status, 'no_data') AS status
FROM security_names LEFT JOIN profile_status USING (stock_id)
