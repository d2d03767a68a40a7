SELECT e.record_id, CASE WHEN r.record_id IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       r.* EXCLUDE (file_id, record_id)
FROM export_records e LEFT JOIN json_records r ON r.record_id = e.record_id
