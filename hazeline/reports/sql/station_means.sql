SELECT station_name,
       round(favg(COLUMNS('^(so2|no2|o3|pm10|pm25)_clean$'))::DECIMAL(38, 10), 2)::DOUBLE AS "\1"
FROM cleaned
GROUP BY station_name
