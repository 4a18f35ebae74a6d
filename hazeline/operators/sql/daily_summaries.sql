-- The daily table over all raw rows.
SELECT day AS aggregation_date, station_code, station_name,
       round(favg(COLUMNS('^(.*)_clean$'))::DECIMAL(38, 10), 2)::DOUBLE AS "avg_\1",
       max(level)::DOUBLE AS max_aqi, min(level)::DOUBLE AS min_aqi,
       round(favg(level)::DECIMAL(38, 10), 2)::DOUBLE AS avg_aqi,
       count(*) AS records_count
FROM cleaned
GROUP BY ALL
