SELECT CASE grouping(station_code) WHEN 1 THEN 'network' ELSE 'station' END AS scope,
       station_code, year(day)::INTEGER AS year,
       count(DISTINCT day) AS total_days,
       count(DISTINCT day) FILTER (level >= 3) AS sensitive_days,
       count(DISTINCT day) FILTER (level >= 4) AS exceedance_days,
       round((100 * exceedance_days / total_days)::DECIMAL(38, 10), 2)::DOUBLE AS exceedance_percentage
FROM cleaned
WHERE day IS NOT NULL
GROUP BY year(day), ROLLUP (station_code)
