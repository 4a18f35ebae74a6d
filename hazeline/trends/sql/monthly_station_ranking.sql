WITH ranked AS (
    SELECT station_code, month_start, round(favg(pm25)::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm25,
           rank() OVER (PARTITION BY month_start ORDER BY avg_pm25 DESC) AS month_rank
    FROM measured
    GROUP BY station_code, month_start
)
SELECT r.*, p.avg_pm25 AS previous_avg_pm25, p.month_rank AS previous_rank,
       round((r.avg_pm25 - p.avg_pm25)::DECIMAL(38, 10), 2)::DOUBLE AS pm25_change
FROM ranked r
LEFT JOIN ranked p ON p.station_code = r.station_code AND p.month_start = r.month_start - INTERVAL 1 MONTH
