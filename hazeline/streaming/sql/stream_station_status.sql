SELECT station_code, station_name, measurement_date, pm25, level::INTEGER AS aqi_level,
       category AS pollution_category, count(*) OVER station AS readings
FROM cleaned
WHERE measurement_date IS NOT NULL AND station_code IS NOT NULL AND pm25 >= 0
WINDOW station AS (PARTITION BY station_code)
QUALIFY row_number() OVER (station ORDER BY measurement_date DESC, loaded_at DESC, id DESC) = 1
