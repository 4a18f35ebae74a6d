WITH held AS (
    SELECT *,
           day IS NOT NULL AND bool_or(loaded_at::DATE BETWEEN DATE '2025-01-05' AND DATE '2025-01-07')
                                   OVER (PARTITION BY day) AS rebuilt,
           CASE WHEN rebuilt THEN 1 + len([b FOR b IN [9, 35.4, 55.4, 125.4, 225.4] IF pm25_clean > b])
                ELSE level END AS final_level
    FROM cleaned
    QUALIFY measurement_date IS NULL OR station_code IS NULL
         OR loaded_at = min(loaded_at) OVER (PARTITION BY measurement_date, station_code)
)
SELECT id, day AS measurement_date, station_code, final_level::DOUBLE AS air_quality_index,
       ['Good', 'Moderate', 'Unhealthy for Sensitive Groups',
        'Unhealthy', 'Very Unhealthy', 'Hazardous'][final_level] AS pollution_category,
       CASE WHEN rebuilt AND flag = 'clean' AND (pm10 > 400 OR pm25 > 225) THEN 'outlier_detected'
            ELSE flag END AS data_quality_flag,
       rebuilt
FROM held
