WITH located AS (
    SELECT * FROM sites WHERE x_m IS NOT NULL AND y_m IS NOT NULL
), served AS (
    SELECT (SELECT first(m.station_code ORDER BY (m.x_m - s.x_m) ** 2 + (m.y_m - s.y_m) ** 2, m.site_id)
            FROM located m
            WHERE m.station_code IS NOT NULL) AS station_code,
           population
    FROM located s
), days AS (
    SELECT measurement_date::DATE AS day, station_code, max(pm25) AS peak
    FROM raw_readings
    WHERE measurement_date IS NOT NULL AND pm25 >= 0
    GROUP BY ALL
)
SELECT day AS measurement_date,
       coalesce(sum(population), 0)::BIGINT AS covered_population,
       coalesce(sum(population) FILTER (peak > 35.4), 0)::BIGINT AS exposed_population
FROM days
LEFT JOIN served USING (station_code)
GROUP BY day
