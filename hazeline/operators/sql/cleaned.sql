-- Every raw row with its filled values, level, label and quality flag.
SELECT *,
       measurement_date::DATE AS day,
       coalesce(so2, 0) AS so2_clean,
       coalesce(no2, 0) AS no2_clean,
       coalesce(o3, 0) AS o3_clean,
       coalesce(co, 0) AS co_clean,
       coalesce(pm10, 0) AS pm10_clean,
       coalesce(pm25, 0) AS pm25_clean,
       1 + len([b FOR b IN [12, 35.4, 55.4, 150.4, 250.4] IF pm25_clean > b]) AS level,
       ['Good', 'Moderate', 'Unhealthy for Sensitive Groups',
        'Unhealthy', 'Very Unhealthy', 'Hazardous'][level] AS category,
       CASE WHEN so2 IS NULL OR no2 IS NULL THEN 'incomplete_data'
            WHEN pm10 > 500 OR pm25 > 250 THEN 'outlier_detected'
            ELSE 'clean' END AS flag
FROM raw_readings
