-- Every feed line with its cells read under its download's header, and why it is rejected, if it is.
WITH split AS (
    SELECT download_id, line_id,
           regexp_extract_all(',' || ltrim(header_line, chr(65279)), ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1) AS names,
           regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1) AS quoted
    FROM feed_lines LEFT JOIN feed_downloads USING (download_id)),
bare AS (
    SELECT download_id, line_id,
           [$code(name) FOR name IN [replace(field, '"', '') FOR field IN names]] AS headers,
           [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) FOR field IN quoted] AS fields
    FROM split),
placed AS (
    SELECT *, list_position(headers, '證券代號') AS code_at, list_position(headers, '持股分級') AS level_at,
           list_position(headers, '人數') AS holders_at, list_position(headers, '股數') AS shares_at,
           coalesce(list_position(headers, '占集保庫存數比例%'), list_position(headers, '佔集保庫存數比例%')) AS pct_at
    FROM bare)
SELECT download_id, line_id, $code(fields[code_at]) AS stock_id, $date(fields[1]) AS data_date,
       $ordinal(fields[level_at]) AS level_no, $count(fields[holders_at]) AS holders,
       $count(fields[shares_at]) AS shares, $percent(fields[pct_at]) AS pct,
       CASE WHEN code_at + level_at + holders_at + shares_at + pct_at IS NULL THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM len(headers) THEN 'bad_shape'
            WHEN stock_id IS NULL OR data_date IS NULL THEN 'no_key' END AS reason
FROM placed
