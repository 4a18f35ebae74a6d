-- The raw rows with a time, a code and a real PM2.5 value.
SELECT *, measurement_date::DATE AS day, date_trunc('hour', measurement_date) AS hour_start,
       date_trunc('month', measurement_date)::DATE AS month_start
FROM raw_readings
WHERE measurement_date IS NOT NULL AND station_code IS NOT NULL AND pm25 >= 0
