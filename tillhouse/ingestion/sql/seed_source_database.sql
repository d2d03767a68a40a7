SELECT * EXCLUDE (file_id, record_id) FROM json_records WHERE file_id IS NOT NULL
