-- Mean and highest PM2.5 per station and date.
SELECT station_code, day, avg(pm25::DECIMAL(38, 9)) AS pm25, max(pm25) AS peak_pm25
FROM measured
GROUP BY ALL
