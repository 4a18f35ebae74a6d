SELECT station_code, station_name, station_name || ' (' || station_code || ')' AS label,
       row_number() OVER (ORDER BY station_name NULLS LAST, station_code NULLS LAST) AS position
FROM (SELECT DISTINCT station_code, station_name FROM raw_readings)
