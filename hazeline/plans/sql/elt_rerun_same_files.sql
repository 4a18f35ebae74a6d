WITH counts AS (
    SELECT count(*) AS extracted,
           count(*) FILTER (outcome = 'failed') AS failed,
           count(*) FILTER (outcome = 'incomplete') AS incomplete,
           count(*) FILTER (outcome IN ('first', 'incomplete')) AS inserted,
           count(DISTINCT (measurement_date::DATE, station_code, station_name))
               FILTER (outcome IN ('first', 'incomplete')) AS summaries
    FROM csv_outcomes
)
SELECT 1 AS run, extracted AS rows_extracted, failed AS rows_failed,
       extracted - failed - inserted AS rows_duplicate, inserted AS rows_inserted,
       inserted AS raw_records, inserted AS analytics_records, summaries AS daily_records
FROM counts
UNION ALL
SELECT 2, extracted, failed, extracted - failed - incomplete, incomplete,
       inserted + incomplete, inserted, summaries
FROM counts
