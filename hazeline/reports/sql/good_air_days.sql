SELECT count(DISTINCT day) FILTER (level <= 2) AS good_days,
       count(DISTINCT day) AS total_days,
       100 * good_days / nullif(total_days, 0) AS good_air_percentage,
       CASE WHEN good_air_percentage >= 80 THEN 'green'
            WHEN good_air_percentage >= 60 THEN 'yellow'
            WHEN good_air_percentage >= 0 THEN 'red' END AS band
FROM cleaned
