WITH labels AS (
    SELECT level_label, count(*) AS row_count, regexp_replace(level_label, '(?s)(以上|-).*', '') AS head,
           regexp_replace(level_label, '[\t-\r\x{85}\pZ]', '', 'g') AS packed
    FROM (SELECT $code(level_label) AS level_label FROM history_rows)
    GROUP BY level_label),
bounded AS (SELECT *, coalesce($count(head), 0) AS lower_bound FROM labels),
matched AS (SELECT *, (SELECT min(level_no) FROM holding_levels WHERE min_shares = lower_bound) AS bucket FROM bounded)
SELECT level_label,
       CASE WHEN packed LIKE '%合計%' THEN 'total' WHEN packed LIKE '%調整%' THEN 'adjustment'
            WHEN bucket IS NOT NULL THEN 'bucket' ELSE 'unknown' END AS kind,
       lower_bound, CASE kind WHEN 'total' THEN 17 WHEN 'adjustment' THEN 16 ELSE bucket END AS level_no, row_count
FROM matched
