SELECT day AS measurement_date, station_code,
       round(favg(pm25_clean)::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm25,
       round(max(pm25_clean)::DECIMAL(38, 10), 2)::DOUBLE AS max_pm25,
       round(min(pm25_clean)::DECIMAL(38, 10), 2)::DOUBLE AS min_pm25
FROM cleaned
WHERE day IS NOT NULL
GROUP BY day, station_code
ORDER BY day, station_code NULLS LAST
