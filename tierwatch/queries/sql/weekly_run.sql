-- uses: stream_change_report, missing_page_rows
WITH buckets AS (
    SELECT *, regexp_replace(level_label, '(?s)(以上|-).*', '') AS head
    FROM (SELECT * EXCLUDE (versions) FROM compact_history UNION ALL FROM missing_page_rows)
    WHERE regexp_matches(regexp_replace(level_label, '[\t-\r\x{85}\pZ]', '', 'g'), '合計|調整') IS NOT TRUE),
bounded AS (
    SELECT stock_id, data_date, $count(head) AS bound, coalesce(holders, 0) AS holders, coalesce(pct, 0) AS pct
    FROM buckets),
sums AS (
    SELECT stock_id, data_date, sum(holders)::BIGINT AS total_holders,
           sum(pct) FILTER (bound >= 1000001) AS p1000,
           greatest(sum(pct) FILTER (bound >= 400001), p1000) AS p400,
           greatest(sum(pct) FILTER (bound >= 100001), p400) AS p100,
           coalesce(100 * sum(holders) FILTER (bound >= 100001) / nullif(total_holders, 0), 0) AS holder_pct_100,
           coalesce(100 * sum(holders) FILTER (bound >= 400001) / nullif(total_holders, 0), 0) AS holder_pct_400,
           coalesce(100 * sum(holders) FILTER (bound >= 1000001) / nullif(total_holders, 0), 0) AS holder_pct_1000
    FROM bounded
    GROUP BY stock_id, data_date
    HAVING max(bound) >= 100001)
SELECT stock_id, data_date, curr_date AS report_date, rank_no::INT AS rank_no, stock_name, diff_100,
       if(p100 > 100, 100, p100)::DOUBLE AS pct_100, if(p400 > 100, 100, p400)::DOUBLE AS pct_400,
       if(p1000 > 100, 100, p1000)::DOUBLE AS pct_1000, holder_pct_100, holder_pct_400, holder_pct_1000, total_holders
FROM stream_change_report LEFT JOIN sums USING (stock_id)
WHERE rank_no <= 10
