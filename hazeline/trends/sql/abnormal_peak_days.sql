SELECT d.station_code, d.day AS measurement_date, d.pm25 AS avg_pm25, count(*) AS baseline_days,
       avg(past.pm25) AS baseline_mean, stddev_samp(past.pm25) AS baseline_sd
FROM measured_days d
JOIN measured_days past ON past.station_code = d.station_code AND past.day BETWEEN d.day - 30 AND d.day - 1
GROUP BY ALL
HAVING baseline_days >= 7 AND min(past.pm25) < max(past.pm25) AND avg_pm25 > baseline_mean + 2 * baseline_sd
