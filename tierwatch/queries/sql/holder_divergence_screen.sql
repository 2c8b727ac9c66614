-- uses: exact_profile
WITH changes AS (
    SELECT c.stock_id, c.data_date, b.data_date AS base_date, (c.pct_400 - b.pct_400)::DOUBLE AS pct_400_change,
           c.total_holders - b.total_holders AS holder_change
    FROM exact_profile c
    JOIN exact_profile b ON b.stock_id = c.stock_id AND c.data_date - b.data_date BETWEEN 28 AND 42
    QUALIFY b.data_date = max(b.data_date) OVER (PARTITION BY c.stock_id, c.data_date))
SELECT *, CASE WHEN pct_400_change >= 1 AND holder_change < 0 THEN 'concentrating'
               WHEN pct_400_change <= -1 AND holder_change > 0 THEN 'dispersing' END AS signal
FROM changes
WHERE signal IS NOT NULL
