WITH updated AS (
    SELECT *,
           CASE WHEN loaded_at > TIMESTAMP '2025-01-10 02:00:00'
                THEN 1 + len([b FOR b IN [9, 35.4, 55.4, 125.4, 225.4] IF pm25_clean > b])
                ELSE level END AS final_level
    FROM cleaned
)
SELECT id, pm25_clean, final_level::DOUBLE AS air_quality_index,
       ['Good', 'Moderate', 'Unhealthy for Sensitive Groups',
        'Unhealthy', 'Very Unhealthy', 'Hazardous'][final_level] AS pollution_category,
       loaded_at AS transformed_at
FROM updated
