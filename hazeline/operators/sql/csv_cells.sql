-- Every line split into cells, beside the header, name and arrival time of its file.
SELECT file_id, line_no, line_text, cells,
       first(cells) OVER file AS header,
       first(file_name) OVER file AS file_name,
       first(arrived_at) OVER file AS arrived_at,
       NOT is_header AND trim(line_text, ' ') <> '' AS is_record
FROM (SELECT *,
             line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
             [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
              FOR cell IN regexp_extract_all(
                  CASE WHEN is_header THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END || ',',
                  '((?:[^",]|"[^"]*")*),', 1)] AS cells
      FROM csv_lines)
WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
