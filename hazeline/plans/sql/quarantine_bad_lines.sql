SELECT file_id, line_no, reason, line_text
FROM csv_records
WHERE reason IS NOT NULL
