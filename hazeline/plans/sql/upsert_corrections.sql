SELECT station_code, measurement_date, id, station_name, so2, no2, o3, co, pm10, pm25, loaded_at
FROM raw_readings
WHERE measurement_date IS NOT NULL AND station_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_code, measurement_date ORDER BY loaded_at DESC, id DESC) = 1
