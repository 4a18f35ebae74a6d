WITH covered AS (
    SELECT DISTINCT station_code, date_trunc('hour', measurement_date) AS hour_start
    FROM raw_readings
    WHERE measurement_date IS NOT NULL AND station_code IS NOT NULL
)
SELECT station_code,
       lag(hour_start) OVER (PARTITION BY station_code ORDER BY hour_start) + INTERVAL 1 HOUR
           AS first_missing_hour,
       hour_start - INTERVAL 1 HOUR AS last_missing_hour,
       date_diff('hour', first_missing_hour, last_missing_hour) + 1 AS missing_hours
FROM covered
QUALIFY missing_hours > 0
