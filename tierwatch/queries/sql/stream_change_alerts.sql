-- uses: weekly_changes
SELECT * EXCLUDE (recency), if(pct_change > 0, 'up', 'down') AS direction
FROM weekly_changes
WHERE abs(pct_change) >= 2
