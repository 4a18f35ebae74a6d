SELECT count(*) AS total_records,
       round(favg(level)::DECIMAL(38, 10), 2)::DOUBLE AS avg_aqi,
       max(level)::DOUBLE AS max_aqi,
       round(favg(pm25_clean)::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm25,
       format('{:,}', total_records) AS total_records_text,
       coalesce(printf('%.2f', avg_aqi), 'N/A') AS avg_aqi_text,
       coalesce(printf('%.2f', max_aqi), 'N/A') AS max_aqi_text,
       coalesce(printf('%.2f', avg_pm25), 'N/A') AS avg_pm25_text
FROM cleaned
