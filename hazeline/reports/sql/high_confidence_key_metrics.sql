SELECT count(*) AS total_records,
       round(favg(level)::DECIMAL(38, 10), 2)::DOUBLE AS avg_aqi,
       max(level)::DOUBLE AS max_aqi,
       round(favg(pm25_clean)::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm25
FROM cleaned
WHERE flag = 'clean'
