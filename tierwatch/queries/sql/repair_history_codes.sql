-- uses: typed_snapshots, typed_history
WITH published AS (
    SELECT stock_id AS candidate, data_date, shares FROM typed_snapshots WHERE level_no = 17
    QUALIFY row_id = min(row_id) OVER (PARTITION BY stock_id, data_date)),
scraped AS (
    SELECT stock_id, data_date, shares FROM typed_history ANTI JOIN typed_snapshots USING (stock_id)
    WHERE regexp_matches(level_label, '合[\t-\r\x{85}\pZ]*計')
    QUALIFY row_id = max(row_id) OVER (PARTITION BY stock_id, data_date)),
confirmed AS (
    SELECT stock_id, candidate FROM scraped JOIN published USING (data_date)
    WHERE candidate = lpad(stock_id, length(candidate)::INT, '0') AND length(candidate) > length(stock_id)
      AND scraped.shares > 0 AND published.shares > 0
    GROUP BY ALL HAVING avg((scraped.shares = published.shares)::INT) > 0.5),
moves AS (SELECT stock_id AS moved_from, min(candidate) AS moved_to FROM confirmed GROUP BY ALL HAVING count(*) = 1)
SELECT coalesce(moved_to, h.stock_id) AS stock_id, data_date, level_label, seq_no, holders, shares, pct, moved_from
FROM typed_history h LEFT JOIN moves ON moved_from = h.stock_id
QUALIFY row_id = max(row_id) OVER (PARTITION BY coalesce(moved_to, h.stock_id), data_date, level_label)
