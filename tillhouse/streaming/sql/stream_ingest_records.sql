SELECT r.* EXCLUDE (file_id), e.file_name AS _source_file
FROM json_records r JOIN export_records e ON e.record_id = r.record_id
