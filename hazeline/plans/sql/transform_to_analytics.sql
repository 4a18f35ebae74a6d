SELECT id, day AS measurement_date, station_code, station_name, COLUMNS('_clean$'),
       level::DOUBLE AS air_quality_index, category AS pollution_category,
       transformed.measurement_date AS hourly_timestamp, flag AS data_quality_flag, transformed_at
FROM transformed
