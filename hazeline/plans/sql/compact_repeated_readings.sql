SELECT id, measurement_date, station_code, station_name, so2, no2, o3, co, pm10, pm25, loaded_at,
       count(*) OVER same AS copies
FROM raw_readings
WINDOW same AS (PARTITION BY measurement_date, station_code, so2, no2, o3, co, pm10, pm25)
QUALIFY row_number() OVER (same ORDER BY loaded_at, id) = 1
