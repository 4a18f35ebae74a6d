WITH copies AS (
    SELECT id, [so2, no2, o3, co, pm10, pm25] AS stored,
           CASE WHEN json_valid(original_row_data) AND regexp_matches(original_row_data, '^\s*\{')
                THEN json_extract_string(original_row_data, ['/SO2', '/NO2', '/O3', '/CO', '/PM10', '/PM2.5'])
           END AS members
    FROM raw_readings
    WHERE original_row_data IS NOT NULL
), compared AS (
    SELECT id, members,
           [['so2', 'no2', 'o3', 'co', 'pm10', 'pm25'][i] FOR i IN range(1, 7)
            IF stored[i] IS DISTINCT FROM
               CASE WHEN regexp_full_match(members[i], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    THEN try_cast(members[i] AS DOUBLE) END] AS names
    FROM copies
)
SELECT id,
       CASE WHEN members IS NULL THEN 'unreadable' WHEN len(names) > 0 THEN 'mismatch' ELSE 'match' END AS status,
       CASE WHEN members IS NOT NULL THEN coalesce(array_to_string(names, ','), '') END AS differing
FROM compared
