SELECT *, TIMESTAMP '2025-03-24 02:00:00' AS _ingested_at,
       'postgres_table:grocery_transactions' AS _source_file, DATE '2025-03-24' AS ingestion_date
FROM grocery_transactions
