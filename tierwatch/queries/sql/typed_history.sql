-- History rows that have a code and a date, with their cells read.
SELECT * FROM (
    SELECT row_id, $code(stock_id) AS stock_id, $date(data_date) AS data_date, $code(level_label) AS level_label,
           $ordinal(seq_no) AS seq_no, $count(holders) AS holders, $count(shares) AS shares, $percent(pct) AS pct
    FROM history_rows)
WHERE stock_id IS NOT NULL AND data_date IS NOT NULL
