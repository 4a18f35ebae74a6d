WITH means AS (
    SELECT station_code, round(favg(pm10_clean)::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm10
    FROM cleaned
    GROUP BY station_code
), located AS (
    SELECT * FROM sites WHERE x_m IS NOT NULL AND y_m IS NOT NULL
)
SELECT site.site_id, site.population, nearest.station_code, sqrt(nearest.squared) AS distance_m, nearest.avg_pm10
FROM located site,
     LATERAL (SELECT monitor.station_code, means.avg_pm10,
                     (monitor.x_m - site.x_m) ** 2 + (monitor.y_m - site.y_m) ** 2 AS squared
              FROM located monitor
              JOIN means ON means.station_code = monitor.station_code
              ORDER BY squared, monitor.site_id
              LIMIT 1) nearest
WHERE site.population > 0 AND nearest.avg_pm10 > 60
