-- uses: change_report_backfill
SELECT * EXCLUDE (data_date, prev_date)
FROM change_report_backfill
WHERE data_date = (SELECT max(data_date) FROM snapshot_calendar)
