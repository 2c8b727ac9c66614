-- The stored snapshots after ingested dates have replaced theirs.
-- uses: typed_snapshots, ingest_snapshot
SELECT * FROM typed_snapshots WHERE data_date NOT IN (SELECT data_date FROM ingest_snapshot)
UNION ALL
SELECT 0, * EXCLUDE (data_year) FROM ingest_snapshot
