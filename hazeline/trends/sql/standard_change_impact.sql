SELECT level::INTEGER AS old_level,
       (1 + len([b FOR b IN [9, 35.4, 55.4, 125.4, 225.4] IF pm25_clean > b]))::INTEGER AS new_level,
       count(*) AS readings,
       count(DISTINCT station_code) AS stations,
       count(DISTINCT (station_code, day)) FILTER (station_code IS NOT NULL AND day IS NOT NULL) AS station_days
FROM cleaned
GROUP BY ALL
