SELECT * FROM staged
WHERE ingestion_date > ALL (
    SELECT ingestion_date FROM keyed WHERE is_valid AND ingestion_date < DATE '2025-03-17')
