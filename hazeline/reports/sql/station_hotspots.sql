WITH long AS (
    SELECT station_code, unnest(['no2', 'pm10']) AS pollutant, unnest([no2_clean, pm10_clean]) AS value
    FROM cleaned
)
SELECT station_code, pollutant,
       round(own::DECIMAL(38, 10), 2)::DOUBLE AS station_mean,
       round(overall::DECIMAL(38, 10), 2)::DOUBLE AS overall_mean,
       round((100 * (own - overall) / nullif(overall, 0))::DECIMAL(38, 10), 2)::DOUBLE AS difference_percentage
FROM (SELECT station_code, pollutant, favg(value) AS own FROM long GROUP BY ALL)
JOIN (SELECT pollutant, favg(value) AS overall FROM long GROUP BY ALL) USING (pollutant)
