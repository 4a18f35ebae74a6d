WITH alerts AS (
    SELECT *,
           measurement_date > lag(measurement_date) OVER (PARTITION BY station_code ORDER BY measurement_date)
                              + INTERVAL 3 HOUR AS opens
    FROM measured
    WHERE pm25 > 55.4
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_code ORDER BY measurement_date) AS number
    FROM alerts
)
SELECT station_code, min(measurement_date) AS started_at, max(measurement_date) AS ended_at,
       count(*) AS readings, max(pm25) AS peak_pm25
FROM numbered
GROUP BY station_code, number
