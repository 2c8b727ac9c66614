-- uses: merged_snapshots
SELECT data_date,
       CASE WHEN data_date NOT IN (SELECT data_date FROM ingest_snapshot) THEN 'kept'
            WHEN data_date IN (SELECT data_date FROM typed_snapshots) THEN 'replaced' ELSE 'added' END AS outcome,
       count(*) AS row_count, count(DISTINCT stock_id) AS securities,
       coalesce(sum(holders) FILTER (level_no BETWEEN 1 AND 15), 0)::BIGINT AS bucket_holders,
       coalesce(sum(shares) FILTER (level_no BETWEEN 1 AND 15), 0)::BIGINT AS bucket_shares
FROM merged_snapshots
GROUP BY data_date
