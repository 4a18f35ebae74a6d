SELECT day AS measurement_date, station_code, count(*) AS readings,
       count(*) FILTER (flag = 'clean') AS clean_readings,
       round((favg(pm10_clean) FILTER (flag = 'clean'))::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm10,
       round((favg(pm25_clean) FILTER (flag = 'clean'))::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm25,
       round(favg(pm25_clean)::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm25_all
FROM cleaned
GROUP BY day, station_code
HAVING clean_readings > 0
