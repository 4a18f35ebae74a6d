WITH RECURSIVE polluted AS (
    SELECT station_code, avg_no2, site_id, x_m, y_m
    FROM (SELECT station_code, round(favg(no2_clean)::DECIMAL(38, 10), 2)::DOUBLE AS avg_no2
          FROM cleaned
          GROUP BY ALL)
    JOIN sites USING (station_code)
    WHERE avg_no2 > 50 AND x_m IS NOT NULL AND y_m IS NOT NULL
    QUALIFY site_id = min(site_id) OVER (PARTITION BY station_code)
), reached AS (
    SELECT * FROM polluted
    UNION
    SELECT r.station_code, r.avg_no2, n.site_id, n.x_m, n.y_m
    FROM reached r
    JOIN polluted n ON (n.x_m - r.x_m) ** 2 + (n.y_m - r.y_m) ** 2 <= 5000 ** 2
)
SELECT station_code, avg_no2, min(site_id) AS zone_id, count(*) AS zone_stations
FROM reached
GROUP BY ALL
