WITH anchors AS (
    SELECT station_code, measurement_date AS moment, avg(pm25) AS value FROM measured GROUP BY ALL
), between_anchors AS (
    SELECT g.id, g.station_code, g.measurement_date, b.value AS earlier, a.value AS later,
           epoch_us(g.measurement_date) - epoch_us(b.moment) AS back,
           epoch_us(a.moment) - epoch_us(g.measurement_date) AS ahead,
           CASE WHEN back = 0 THEN 'same_time'
                WHEN back <= 6 * 3600e6 AND ahead <= 6 * 3600e6 THEN 'linear'
                ELSE 'none' END AS method
    FROM (SELECT * FROM raw_readings WHERE pm25 IS NULL OR pm25 < 0) g
    ASOF LEFT JOIN anchors b ON b.station_code = g.station_code AND b.moment <= g.measurement_date
    ASOF LEFT JOIN anchors a ON a.station_code = g.station_code AND a.moment >= g.measurement_date
)
SELECT id, station_code, measurement_date,
       CASE method WHEN 'same_time' THEN earlier
                   WHEN 'linear' THEN earlier + (later - earlier) * (back / (back + ahead)) END AS pm25_filled,
       method
FROM between_anchors
