-- The rows that a catch-up transform and the following nightly one take.
SELECT *, TIMESTAMP '2025-01-10 02:00:00' AS transformed_at
FROM cleaned
WHERE loaded_at <= TIMESTAMP '2025-01-10 02:00:00'
UNION ALL
SELECT *, TIMESTAMP '2025-01-11 02:00:00'
FROM cleaned late
WHERE loaded_at > TIMESTAMP '2025-01-10 02:00:00'
  AND NOT EXISTS (SELECT 1
                  FROM raw_readings early
                  WHERE early.loaded_at <= TIMESTAMP '2025-01-10 02:00:00'
                    AND early.measurement_date = late.measurement_date
                    AND early.station_code = late.station_code)
