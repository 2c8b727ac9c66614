-- uses: typed_snapshots
SELECT data_date, strftime(data_date, '%Y%m%d') AS date_key, year(data_date)::INT AS data_year,
       (row_number() OVER (ORDER BY data_date DESC))::INT AS recency,
       lag(data_date) OVER (ORDER BY data_date) AS prev_date, (data_date - prev_date)::INT AS gap_days,
       count(DISTINCT stock_id) AS securities
FROM typed_snapshots
GROUP BY data_date
