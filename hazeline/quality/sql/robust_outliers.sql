WITH centred AS (
    SELECT *, median(pm25) OVER (PARTITION BY station_code, month_start) AS median_pm25 FROM measured
)
SELECT id, station_code, measurement_date, pm25, median_pm25,
       median(abs(pm25 - median_pm25)) OVER (PARTITION BY station_code, month_start) AS mad,
       0.6745 * (pm25 - median_pm25) / nullif(mad, 0) AS score
FROM centred
QUALIFY abs(score) > 3.5
