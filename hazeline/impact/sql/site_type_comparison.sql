WITH types AS (
    SELECT station_code, nullif(lower(trim(first(site_type ORDER BY site_id), ' ')), '') AS kind
    FROM sites
    GROUP BY station_code
)
SELECT coalesce(kind, 'unknown') AS site_type, count(DISTINCT station_code) AS stations, count(*) AS readings,
       round(favg(COLUMNS('^(so2|no2|pm10|pm25)_clean$'))::DECIMAL(38, 10), 2)::DOUBLE AS "avg_\1"
FROM cleaned
LEFT JOIN types USING (station_code)
GROUP BY ALL
