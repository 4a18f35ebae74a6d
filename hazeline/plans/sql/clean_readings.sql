SELECT id, day AS measurement_date, hour(cleaned.measurement_date)::INTEGER AS hour_of_day,
       cleaned.measurement_date AS hourly_timestamp, station_code, station_name, COLUMNS('_clean$'),
       level::DOUBLE AS air_quality_index, category AS pollution_category, flag AS data_quality_flag
FROM cleaned
