-- uses: typed_snapshots, typed_history
WITH firsts AS (
    FROM typed_snapshots WHERE level_no BETWEEN 1 AND 15 OR level_no = 17
    QUALIFY row_id = min(row_id) OVER (PARTITION BY stock_id, data_date, level_no)),
sound AS (
    SELECT stock_id, data_date
    FROM firsts LEFT JOIN holding_levels USING (level_no)
    JOIN (SELECT stock_id, data_date, shares AS total FROM firsts WHERE level_no = 17 AND shares > 0)
        USING (stock_id, data_date)
    GROUP BY ALL
    HAVING sum(if(level_no = 17, holders, -holders)) = 0
       AND bool_and((pct * 100)::HUGEINT = shares::HUGEINT * 10000 // total)
       AND count(*) FILTER (shares < holders::HUGEINT * min_shares OR shares > holders::HUGEINT * max_shares) = 0)
SELECT stock_id, data_date,
       CASE WHEN level_no = 17 THEN '合' || chr(12288) || '計'
            WHEN max_shares IS NULL THEN format('{:,}以上', min_shares)
            ELSE format('{:,}-{:,}', min_shares, max_shares) END AS level_label,
       least(level_no, 16) AS seq_no, holders, shares, pct
FROM firsts SEMI JOIN sound USING (stock_id, data_date) ANTI JOIN typed_history USING (stock_id, data_date)
LEFT JOIN holding_levels USING (level_no)
WHERE holders + shares + pct IS NOT NULL
QUALIFY count(level_label) OVER (PARTITION BY stock_id, data_date) = 16
