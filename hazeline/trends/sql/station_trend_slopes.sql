WITH full_days AS (
    SELECT station_code, pollutant, measurement_date::DATE - DATE '1970-01-01' AS day, favg(value) AS mean
    FROM raw_readings UNPIVOT (value FOR pollutant IN (so2, no2, o3, co, pm10, pm25))
    WHERE measurement_date IS NOT NULL AND station_code IS NOT NULL AND value >= 0
    GROUP BY ALL
    HAVING count(DISTINCT hour(measurement_date)) >= 18
)
SELECT station_code, pollutant, count(*) AS days, avg(mean) AS mean_value,
       regr_slope(mean, day) AS slope_per_day
FROM full_days
GROUP BY ALL
HAVING days >= 7
