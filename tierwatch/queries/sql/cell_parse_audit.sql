WITH cells AS (
    SELECT 'snapshot_rows' AS table_name, unnest(['data_date', 'level_no', 'holders', 'shares', 'pct']) AS column_name,
           unnest([data_date, level_no, holders, shares, pct]) AS cell, row_id
    FROM (FROM snapshot_rows UNION ALL BY NAME SELECT NULL AS row_id)
    UNION ALL
    SELECT 'history_rows', unnest(['data_date', 'seq_no', 'holders', 'shares', 'pct']),
           unnest([data_date, seq_no, holders, shares, pct]), row_id
    FROM (FROM history_rows UNION ALL BY NAME SELECT NULL AS row_id)),
texts AS (
    SELECT table_name, column_name, $code(cell) AS trimmed, count(row_id) AS n,
           CASE WHEN column_name = 'data_date' THEN $date(cell) IS NOT NULL
                WHEN column_name = 'pct' THEN $percent(cell) IS NOT NULL
                WHEN column_name IN ('holders', 'shares') THEN $count(cell) IS NOT NULL
                ELSE $ordinal(cell) IS NOT NULL END AS readable
    FROM cells
    GROUP BY ALL)
SELECT table_name, column_name, sum(if(readable, n, 0))::BIGINT AS readable_cells,
       sum(if(trimmed IS NULL, n, 0))::BIGINT AS blank_cells,
       sum(n)::BIGINT - readable_cells - blank_cells AS garbage_cells,
       first(trimmed ORDER BY n DESC, trimmed) FILTER (NOT readable AND trimmed IS NOT NULL) AS top_garbage
FROM texts
GROUP BY table_name, column_name
