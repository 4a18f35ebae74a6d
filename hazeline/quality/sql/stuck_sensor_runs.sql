WITH islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY station_code ORDER BY measurement_date, id)
         - row_number() OVER (PARTITION BY station_code, pm25 ORDER BY measurement_date, id) AS island
    FROM measured
)
SELECT first(id ORDER BY measurement_date, id) AS first_id, station_code,
       min(measurement_date) AS started_at, max(measurement_date) AS ended_at, pm25, count(*) AS readings
FROM islands
GROUP BY station_code, pm25, island
HAVING count(DISTINCT measurement_date) >= 6
