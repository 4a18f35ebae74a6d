WITH marked AS (
    SELECT id, station_code, measurement_date, loaded_at, pm25,
           first(id) OVER reading AS original_id,
           first(pm25) OVER reading AS original_pm25,
           (level - first(level) OVER reading)::INTEGER AS level_change,
           min(loaded_at) OVER same_values > first(loaded_at) OVER reading AS unlike_all_originals
    FROM cleaned
    WHERE measurement_date IS NOT NULL AND station_code IS NOT NULL
    WINDOW reading AS (PARTITION BY measurement_date, station_code ORDER BY loaded_at, id),
           same_values AS (PARTITION BY measurement_date, station_code, so2, no2, o3, co, pm10, pm25)
)
SELECT * EXCLUDE (unlike_all_originals) FROM marked WHERE unlike_all_originals
