SELECT max(ingestion_date) AS ingestion_date FROM facts
