SELECT station_code, date_trunc('month', aggregation_date)::DATE AS month_start,
       sum(d.records_count)::BIGINT AS records_count,
       round((fsum(d.avg_pm25 * d.records_count) / sum(d.records_count))::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm25,
       round((fsum(d.avg_aqi * d.records_count) / sum(d.records_count))::DECIMAL(38, 10), 2)::DOUBLE AS avg_aqi,
       max(d.max_aqi) AS max_aqi
FROM daily_summaries d
WHERE aggregation_date IS NOT NULL AND station_code IS NOT NULL
GROUP BY CUBE (station_code, month_start)
HAVING count(*) > 0
