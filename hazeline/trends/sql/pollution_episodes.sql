WITH islands AS (
    SELECT *, hour_start - to_hours(dense_rank() OVER (PARTITION BY station_code ORDER BY hour_start)) AS island
    FROM measured
    WHERE pm25 > 55.4
)
SELECT station_code, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       count(DISTINCT hour_start) AS hours, count(*) AS readings, max(pm25) AS peak_pm25,
       first(measurement_date ORDER BY pm25 DESC, measurement_date) AS peak_at
FROM islands
GROUP BY station_code, island
