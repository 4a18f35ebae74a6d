SELECT station_code,
       round(favg(no2_clean)::DECIMAL(38, 10), 2)::DOUBLE AS avg_no2,
       round(favg(pm10_clean)::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm10,
       avg_no2 > 50 AS no2_over, avg_pm10 > 60 AS pm10_over
FROM cleaned
GROUP BY station_code
HAVING no2_over OR pm10_over
