SELECT * EXCLUDE (log, last_ingestion_date) FROM summaries WHERE log = 'both'
