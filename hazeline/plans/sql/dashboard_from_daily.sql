WITH views(view_no, first_day, station, lowest, highest) AS (
    VALUES (1, DATE '2025-01-04', NULL, 1, 6), (2, DATE '2000-01-01', NULL, 1, 2),
           (3, DATE '2000-01-01', '000001', 4, 6)
), in_scope AS (
    SELECT * FROM views JOIN transformed
    ON day BETWEEN first_day AND DATE '2025-01-11' AND (station IS NULL OR station = station_code)
), matching AS (
    SELECT * FROM in_scope WHERE level BETWEEN lowest AND highest
), panels AS (
    SELECT view_no, 'kpis' AS panel, NULL::DATE AS measurement_date, NULL::VARCHAR AS station_code,
           NULL::VARCHAR AS label, ['total_records', 'avg_aqi', 'max_aqi', 'avg_pm25'] AS metrics,
           [count(id), round(favg(level)::DECIMAL(38, 10), 2)::DOUBLE, max(level),
            round(favg(pm25_clean)::DECIMAL(38, 10), 2)::DOUBLE] AS numbers
    FROM views LEFT JOIN matching USING (view_no)
    GROUP BY view_no
    UNION ALL
    SELECT view_no, 'trend', day, station_code, NULL, ['avg_pm25', 'max_pm25', 'min_pm25'],
           [round(n::DECIMAL(38, 10), 2)::DOUBLE FOR n IN [favg(pm25_clean), max(pm25_clean), min(pm25_clean)]]
    FROM in_scope
    GROUP BY view_no, day, station_code
    UNION ALL
    SELECT view_no, 'comparison', NULL, NULL, station_name, ['so2', 'no2', 'o3', 'pm10', 'pm25'],
           [round(n::DECIMAL(38, 10), 2)::DOUBLE
            FOR n IN [favg(so2_clean), favg(no2_clean), favg(o3_clean), favg(pm10_clean), favg(pm25_clean)]]
    FROM in_scope
    GROUP BY view_no, station_name
    UNION ALL
    SELECT view_no, 'distribution', NULL, NULL, category, ['readings', 'percentage'],
           [count(*), round((100 * count(*) / sum(count(*)) OVER (PARTITION BY view_no))::DECIMAL(38, 10), 2)::DOUBLE]
    FROM matching
    GROUP BY view_no, category
    UNION ALL
    SELECT DISTINCT unnest([1, 2, 3]), 'stations', NULL::DATE, station_code, station_name, ['listed'], [1]
    FROM transformed
)
SELECT view_no, panel, measurement_date, station_code, label, unnest(metrics) AS metric, unnest(numbers) AS value
FROM panels
