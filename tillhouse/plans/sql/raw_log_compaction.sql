SELECT * EXCLUDE (_ingested_at, _source_file, ingestion_date),
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at,
       count(DISTINCT _ingested_at) AS load_count, count(*) AS row_count
FROM raw_grocery_transactions
GROUP BY ALL
