-- uses: compact_history
SELECT stock_id, count(*) AS row_count, count(DISTINCT data_date) AS date_count, min(data_date) AS first_date,
       max(data_date) AS last_date, count(DISTINCT level_label) AS label_count,
       coalesce(sum(holders), 0)::BIGINT AS holders_sum, coalesce(sum(shares), 0)::BIGINT AS shares_sum
FROM compact_history
GROUP BY stock_id
