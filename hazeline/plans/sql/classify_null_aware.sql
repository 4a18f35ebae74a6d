SELECT id, pm25,
       CASE WHEN pm25 IS NOT NULL THEN level::INTEGER END AS aqi_level,
       CASE WHEN pm25 IS NOT NULL THEN category ELSE 'Unknown' END AS pollution_category
FROM cleaned
