SELECT _ingested_at, ingestion_date, count(*) AS rows_loaded,
       (sum(count(*)) OVER (ORDER BY _ingested_at))::BIGINT AS total_rows,
       lag(ingestion_date) OVER (ORDER BY _ingested_at) AS watermark_before,
       greatest(ingestion_date - watermark_before - 1, 0) AS missed_days
FROM raw_grocery_transactions
GROUP BY _ingested_at, ingestion_date
