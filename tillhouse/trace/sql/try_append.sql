SELECT *, TIMESTAMP '2025-03-24 02:00:00' AS _ingested_at,
       'postgres_table:untyped_transactions' AS _source_file
FROM untyped_transactions
