SELECT loaded_at, count(*) AS readings,
       count(*) FILTER (delay IN (0, 1)) AS on_time,
       count(*) FILTER (delay >= 2) AS late,
       count(*) FILTER (delay < 0) AS future_dated,
       count(*) FILTER (delay IS NULL) AS undated,
       count(DISTINCT measurement_date::DATE) AS dates_touched,
       max(delay)::INTEGER AS max_delay_days
FROM (SELECT *, loaded_at::DATE - measurement_date::DATE AS delay FROM raw_readings)
GROUP BY loaded_at
