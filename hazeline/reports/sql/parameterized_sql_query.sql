SELECT call_no, id, measurement_date AS hourly_timestamp, station_code, pm25_clean,
       category AS pollution_category
FROM cleaned
JOIN (VALUES (1, '000001'), (2, 'x'' OR ''1''=''1')) calls (call_no, station_code) USING (station_code)
WHERE day BETWEEN DATE '2024-01-01' AND DATE '2025-01-07' AND category IN ('Moderate', 'Unhealthy')
