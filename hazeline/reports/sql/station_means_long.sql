SELECT station_name, pollutant, round(favg(coalesce(value, 0))::DECIMAL(38, 10), 2)::DOUBLE AS concentration
FROM raw_readings UNPIVOT INCLUDE NULLS (value FOR pollutant IN (so2, no2, o3, pm10, pm25))
GROUP BY ALL
