SELECT station_code, month_start, count(*) AS readings,
       count(DISTINCT date_trunc('hour', measurement_date)) AS hours_covered,
       round((100 * hours_covered / (24 * day(last_day(month_start))))::DECIMAL(38, 10), 2)::DOUBLE
           AS coverage_percentage,
       count(*) - count(COLUMNS('^(so2|no2|o3|co|pm10|pm25)$')) AS "null_\1",
       count(*) FILTER (so2 < 0 OR no2 < 0 OR o3 < 0 OR co < 0 OR pm10 < 0 OR pm25 < 0) AS negative_readings
FROM (SELECT *, date_trunc('month', measurement_date)::DATE AS month_start FROM raw_readings)
WHERE measurement_date IS NOT NULL
GROUP BY station_code, month_start
