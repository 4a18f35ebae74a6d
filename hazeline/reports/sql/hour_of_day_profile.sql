SELECT hour(measurement_date)::INTEGER AS hour_of_day, count(*) AS readings,
       round(favg(pm25_clean)::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm25
FROM cleaned
WHERE day IS NOT NULL
GROUP BY ALL
