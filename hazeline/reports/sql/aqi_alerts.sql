SELECT id, station_code, station_name, measurement_date AS hourly_timestamp, pm25,
       level::DOUBLE AS air_quality_index, category AS pollution_category
FROM cleaned
WHERE level >= 4
