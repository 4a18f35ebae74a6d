WITH judged AS (
    SELECT station_code, observed_at::DATE AS day,
           2 * count(*) FILTER (upper_temperature_c > temperature_c) > count(*) AS inversion
    FROM (SELECT DISTINCT * FROM weather_observations)
    WHERE temperature_c IS NOT NULL AND upper_temperature_c IS NOT NULL
    GROUP BY ALL
)
SELECT station_code, inversion, count(*) AS days, avg(pm25) AS avg_pm25,
       count(*) FILTER (peak_pm25 > 55.4) AS exceedance_days
FROM measured_days
JOIN judged USING (station_code, day)
GROUP BY ALL
