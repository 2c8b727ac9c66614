-- uses: parsed_feed
WITH aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY data_date ORDER BY download_id DESC) AS age
    FROM parsed_feed WHERE reason IS NULL),
kept AS (
    SELECT * FROM aged
    WHERE data_date IN (SELECT data_date FROM aged WHERE age = 2) AND stock_id NOT LIKE 'Y%' AND level_no <> 16
    QUALIFY row_number() OVER (PARTITION BY data_date, age, stock_id, level_no ORDER BY line_id DESC) = 1)
SELECT data_date, stock_id, level_no,
       CASE WHEN o.line_id IS NULL THEN 'added' WHEN n.line_id IS NULL THEN 'removed' ELSE 'changed' END AS finding,
       o.holders AS old_holders, n.holders AS new_holders, o.shares AS old_shares, n.shares AS new_shares,
       o.pct AS old_pct, n.pct AS new_pct
FROM (FROM kept WHERE age = 2) o FULL JOIN (FROM kept WHERE age = 1) n USING (data_date, stock_id, level_no)
WHERE finding <> 'changed' OR (o.holders, o.shares, o.pct) IS DISTINCT FROM (n.holders, n.shares, n.pct)
