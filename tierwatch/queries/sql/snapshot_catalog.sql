WITH named AS (
    SELECT file_path, regexp_extract(file_path, '(^|/)stock_dist_(\d{8})\.csv$', 2) AS digits FROM archive_files),
dated AS (SELECT split_part(file_path, '/', 1) AS desk, $date(digits) AS file_date, file_path FROM named)
SELECT desk, file_date, max(file_path) AS file_path, count(*) AS copies,
       (row_number() OVER (PARTITION BY desk ORDER BY file_date DESC))::INT AS recency
FROM dated
WHERE file_date IS NOT NULL
GROUP BY desk, file_date
