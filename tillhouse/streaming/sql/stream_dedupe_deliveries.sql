SELECT DISTINCT * EXCLUDE (_ingested_at, _source_file, ingestion_date)
FROM raw_grocery_transactions
