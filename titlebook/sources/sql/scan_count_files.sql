SELECT file_id, record_no, champion, conference, titles
FROM delivered_records
WHERE is_valid
