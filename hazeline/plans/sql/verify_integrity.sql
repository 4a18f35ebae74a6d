SELECT 'success' AS status, count(*) AS raw_records,
       (SELECT count(*) FROM transformed) AS analytics_records,
       count(*) - count(so2) AS null_so2,
       count(*) - count(no2) AS null_no2,
       count(*) - count(pm25) AS null_pm25
FROM raw_readings
