WITH files AS (
    SELECT file_id, file_name, header, count(*) FILTER (is_record) AS rows_extracted,
           ['Measurement date', 'Station code', 'Station name',
            'SO2', 'NO2', 'O3', 'CO', 'PM10', 'PM2.5'] AS known
    FROM csv_cells
    GROUP BY file_id, file_name, header
)
SELECT file_id, file_name, rows_extracted,
       coalesce(array_to_string([title FOR title IN known IF NOT list_contains(header, title)], ','), '')
           AS absent_columns,
       len([title FOR title IN header IF NOT list_contains(known, title)]) AS unknown_columns
FROM files
