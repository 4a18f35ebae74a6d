WITH long AS (
    SELECT id, station_code, unnest(range(6)) AS place,
           unnest(['so2', 'no2', 'o3', 'co', 'pm10', 'pm25']) AS pollutant,
           unnest([so2, no2, o3, co, pm10, pm25]) AS value
    FROM raw_readings
    WHERE station_code IS NOT NULL
), paired AS (
    SELECT a.station_code, a.pollutant AS pollutant_a, b.pollutant AS pollutant_b,
           CASE WHEN a.value >= 0 AND b.value >= 0 THEN a.value END AS x,
           CASE WHEN a.value >= 0 AND b.value >= 0 THEN b.value END AS y
    FROM long a
    JOIN long b ON b.id = a.id AND b.place > a.place
)
SELECT station_code, pollutant_a, pollutant_b, count(x) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM paired
GROUP BY ALL
