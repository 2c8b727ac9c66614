-- uses: level_counts, security_names
WITH segmented AS (
    SELECT *, unnest([if(stock_id IN (SELECT stock_id FROM security_names), 'listed', 'unlisted'), 'all']) AS segment
    FROM level_counts),
sums AS (
    SELECT data_date, segment, coalesce(level_no, 17) AS level_no, sum(holders)::BIGINT AS holders,
           sum(shares)::BIGINT AS shares, count(DISTINCT stock_id) FILTER (holders > 0) AS securities
    FROM segmented
    GROUP BY data_date, segment, ROLLUP (segmented.level_no))
SELECT s.*, 100 * s.shares / nullif(t.shares, 0) AS share_pct
FROM sums s JOIN sums t ON t.data_date = s.data_date AND t.segment = s.segment AND t.level_no = 17
