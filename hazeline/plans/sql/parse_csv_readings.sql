SELECT file_id, line_no, measurement_date, station_code, station_name, so2, no2, o3, co, pm10, pm25
FROM csv_records
WHERE reason IS NULL
