WITH judged AS (
    SELECT file_id, outcome,
           outcome = 'incomplete' OR (outcome = 'first' AND NOT EXISTS (
               SELECT 1
               FROM raw_readings r
               WHERE r.measurement_date = c.measurement_date AND r.station_code = c.station_code
                 AND r.so2 = c.so2 AND r.no2 = c.no2 AND r.o3 = c.o3
                 AND r.co = c.co AND r.pm10 = c.pm10 AND r.pm25 = c.pm25)) AS inserted
    FROM csv_outcomes c
)
SELECT file_id, count(outcome) AS rows_extracted,
       count(*) FILTER (inserted) AS rows_inserted,
       count(*) FILTER (NOT inserted AND outcome <> 'failed') AS rows_duplicate,
       count(*) FILTER (outcome = 'failed') AS rows_failed
FROM (SELECT DISTINCT file_id FROM csv_lines)
LEFT JOIN judged USING (file_id)
GROUP BY file_id
