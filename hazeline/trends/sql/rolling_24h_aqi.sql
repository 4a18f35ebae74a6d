WITH rolled AS (
    SELECT station_code, hour_start, count(*) OVER last_day AS hours_in_window,
           round((avg(value) OVER last_day)::DECIMAL(38, 10), 2)::DOUBLE AS pm25_24h
    FROM (SELECT station_code, hour_start, favg(pm25) AS value FROM measured GROUP BY ALL)
    WINDOW last_day AS (PARTITION BY station_code ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
)
SELECT *,
       CASE WHEN hours_in_window >= 18
            THEN 1 + len([b FOR b IN [12, 35.4, 55.4, 150.4, 250.4] IF pm25_24h > b]) END::INTEGER AS aqi_level
FROM rolled
