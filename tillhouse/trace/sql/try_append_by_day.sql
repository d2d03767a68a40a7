SELECT *, TIMESTAMP '2025-03-24 02:00:00' AS _ingested_at,
       'postgres_table:loyalty_snapshots' AS _source_file
FROM loyalty_snapshots
