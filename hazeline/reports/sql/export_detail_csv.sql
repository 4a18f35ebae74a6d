SELECT day AS measurement_date, station_name, station_code,
       round(COLUMNS('^(so2|no2|o3|pm10|pm25)_clean$')::DECIMAL(38, 10), 2)::DOUBLE AS "\1",
       level::DOUBLE AS aqi, category AS pollution_category, flag AS data_quality_flag
FROM cleaned
WHERE day BETWEEN DATE '2025-01-03' AND DATE '2025-01-10'
ORDER BY cleaned.measurement_date DESC, station_code NULLS LAST, id
LIMIT 500
