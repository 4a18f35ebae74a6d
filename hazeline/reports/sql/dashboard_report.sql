WITH in_scope AS (
    SELECT * FROM cleaned WHERE day BETWEEN DATE '2025-01-03' AND DATE '2025-01-10'
), matching AS (
    SELECT * FROM in_scope WHERE level >= 4
), panels AS (
    SELECT 'kpis' AS panel, NULL::DATE AS measurement_date, NULL::VARCHAR AS station_code,
           NULL::VARCHAR AS label, ['total_records', 'avg_aqi', 'max_aqi', 'avg_pm25'] AS metrics,
           [count(*), round(favg(level)::DECIMAL(38, 10), 2)::DOUBLE, max(level),
            round(favg(pm25_clean)::DECIMAL(38, 10), 2)::DOUBLE] AS numbers
    FROM matching
    UNION ALL
    SELECT 'trend', day, station_code, NULL, ['avg_pm25', 'max_pm25', 'min_pm25'],
           [round(n::DECIMAL(38, 10), 2)::DOUBLE FOR n IN [favg(pm25_clean), max(pm25_clean), min(pm25_clean)]]
    FROM in_scope
    GROUP BY day, station_code
    UNION ALL
    SELECT 'comparison', NULL, NULL, station_name, ['so2', 'no2', 'o3', 'pm10', 'pm25'],
           [round(n::DECIMAL(38, 10), 2)::DOUBLE
            FOR n IN [favg(so2_clean), favg(no2_clean), favg(o3_clean), favg(pm10_clean), favg(pm25_clean)]]
    FROM in_scope
    GROUP BY station_name
    UNION ALL
    SELECT 'distribution', NULL, NULL, category, ['readings', 'percentage'],
           [count(*), round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(38, 10), 2)::DOUBLE]
    FROM matching
    GROUP BY category
    UNION ALL
    SELECT DISTINCT 'stations', NULL::DATE, station_code, station_name, ['listed'], [1] FROM cleaned
    UNION ALL
    SELECT 'detail', NULL, NULL, NULL, ['rows'], [least(count(*), 500)] FROM matching
)
SELECT panel, measurement_date, station_code, label, unnest(metrics) AS metric, unnest(numbers) AS value
FROM panels
