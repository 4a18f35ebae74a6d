WITH months AS (
    SELECT station_code, date_trunc('month', day)::DATE AS month_start,
           unnest(['any', 'all']) AS day_rule,
           count(DISTINCT day) AS total_days,
           unnest([count(DISTINCT day) FILTER (level <= 2),
                   count(DISTINCT day) - count(DISTINCT day) FILTER (level > 2)]) AS good_days
    FROM cleaned
    WHERE day IS NOT NULL
    GROUP BY station_code, month_start
)
SELECT *, 100 * good_days / total_days AS good_air_percentage,
       CASE WHEN good_air_percentage >= 80 THEN 'green'
            WHEN good_air_percentage >= 60 THEN 'yellow'
            ELSE 'red' END AS band
FROM months
