SELECT (1 + len([b FOR b IN [12, 35.4, 55.4, 150.4, 250.4] IF rounded > b]))::INTEGER AS aqi_level,
       count(*) AS station_days, sum(cases)::BIGINT AS admissions, avg(cases) AS admissions_per_day
FROM (SELECT cases, round(pm25::DECIMAL(38, 10), 2)::DOUBLE AS rounded FROM admission_days)
GROUP BY ALL
