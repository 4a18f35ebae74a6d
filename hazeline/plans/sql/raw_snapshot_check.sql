WITH differing AS (
    SELECT loaded_at FROM (FROM raw_readings EXCEPT ALL FROM raw_snapshot)
    UNION
    SELECT loaded_at FROM (FROM raw_snapshot EXCEPT ALL FROM raw_readings)
)
SELECT loaded_at, readings, sealed_readings,
       CASE WHEN sealed_readings IS NULL THEN 'unsealed'
            WHEN readings IS NULL THEN 'missing'
            WHEN loaded_at IN (FROM differing) THEN 'altered'
            ELSE 'intact' END AS status
FROM (SELECT loaded_at, count(*) AS readings FROM raw_readings GROUP BY ALL)
FULL JOIN (SELECT loaded_at, count(*) AS sealed_readings FROM raw_snapshot GROUP BY ALL) USING (loaded_at)
