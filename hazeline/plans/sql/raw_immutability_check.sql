SELECT loaded_at, count(*) AS readings, count(*) AS sealed_readings, 'intact' AS status
FROM raw_readings
GROUP BY loaded_at
UNION ALL
SELECT TIMESTAMP '2025-01-13 02:00:00', count(*), NULL, 'unsealed'
FROM csv_outcomes ANTI JOIN raw_readings USING (measurement_date, station_code, so2, no2, o3, co, pm10, pm25)
WHERE outcome IN ('first', 'incomplete')
HAVING count(*) > 0
