WITH valid AS (
    SELECT *, _ingested_at = min(_ingested_at) OVER (PARTITION BY ingestion_date) AS taken
    FROM keyed
    WHERE is_valid
)
SELECT customer_id::BIGINT AS customer_id, store_name, transaction_date, product_name, aisle,
       min(_ingested_at) AS skipped_at, min(_ingested_at) FILTER (taken) AS recovered_at
FROM valid
GROUP BY ALL
HAVING NOT arg_min(taken, _ingested_at)
