WITH seen AS (
    SELECT $code(stock_id) AS stock_id, 'list' AS place FROM security_list
    UNION SELECT $code(stock_id), 'snapshots' FROM snapshot_rows
    UNION SELECT $code(stock_id), 'history' FROM history_rows),
codes AS (
    SELECT stock_id, bool_or(place = 'list') AS in_list, bool_or(place = 'snapshots') AS in_snapshots,
           bool_or(place = 'history') AS in_history
    FROM seen WHERE stock_id IS NOT NULL GROUP BY stock_id)
SELECT c.*, arg_min(p.stock_id, length(p.stock_id)) AS padded_match
FROM codes c
LEFT JOIN codes p ON ltrim(p.stock_id, '0') = ltrim(c.stock_id, '0') AND length(p.stock_id) > length(c.stock_id)
                 AND p.in_snapshots AND NOT c.in_snapshots
WHERE NOT (c.in_list AND c.in_snapshots AND c.in_history)
GROUP BY ALL
