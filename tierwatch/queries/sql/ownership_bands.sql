-- uses: level_counts
WITH sums AS (
    SELECT stock_id, data_date, band, sum(if(level_no BETWEEN low AND high, holders, 0))::BIGINT AS holders,
           sum(if(level_no BETWEEN low AND high, shares, 0))::BIGINT AS shares
    FROM (SELECT *, unnest(['under_100', '100_to_399', '400_to_999', '1000_up']) AS band,
                 unnest([1, 10, 12, 15]) AS low, unnest([9, 11, 14, 15]) AS high
          FROM level_counts)
    GROUP BY ALL)
SELECT *, 100 * holders / nullif(sum(holders) OVER w, 0) AS holder_pct,
       100 * shares / nullif(sum(shares) OVER w, 0) AS share_pct, shares / nullif(holders, 0) AS mean_holding
FROM sums
WINDOW w AS (PARTITION BY stock_id, data_date)
