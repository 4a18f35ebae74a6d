WITH analytics AS (
    SELECT measurement_date::DATE AS day, station_code, station_name,
           coalesce(COLUMNS('^(so2|no2|o3|co|pm10|pm25)$'), 0) AS "\1_clean",
           1 + len([b FOR b IN [12, 35.4, 55.4, 150.4, 250.4] IF coalesce(pm25, 0) > b]) AS level,
           arrived_at > TIMESTAMP '2025-01-12 02:00:00' AS second_night
    FROM csv_outcomes
    WHERE outcome IN ('first', 'incomplete')
    QUALIFY second_night = min(second_night) OVER (PARTITION BY measurement_date, station_code)
)
SELECT day AS aggregation_date, station_code, station_name,
       round(favg(COLUMNS('^(.*)_clean$'))::DECIMAL(38, 10), 2)::DOUBLE AS "avg_\1",
       max(level)::DOUBLE AS max_aqi, min(level)::DOUBLE AS min_aqi,
       round(favg(level)::DECIMAL(38, 10), 2)::DOUBLE AS avg_aqi,
       count(*) AS records_count
FROM analytics
GROUP BY ALL
