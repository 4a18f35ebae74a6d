SELECT (row_number() OVER (ORDER BY cleaned.measurement_date DESC, station_code NULLS LAST, id))::INTEGER
           AS position,
       day AS measurement_date, station_name, pm25_clean,
       level::DOUBLE AS air_quality_index, category AS pollution_category
FROM cleaned
WHERE day IS NOT NULL
QUALIFY position <= 10
