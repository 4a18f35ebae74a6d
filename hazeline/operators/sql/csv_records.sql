-- Every record as a typed reading, with the reason if it is rejected.
WITH bound AS (
    SELECT *,
           [CASE WHEN NOT list_contains(['', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null',
                                         'None', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND',
                                         '1.#QNAN', '-1.#QNAN'], trim(cell, ' ')) THEN cell END
            FOR cell IN [cells[list_position(header, title)]
                         FOR title IN ['Measurement date', 'Station code', 'Station name',
                                       'SO2', 'NO2', 'O3', 'CO', 'PM10', 'PM2.5']]] AS given
    FROM csv_cells
    WHERE is_record
), typed AS (
    SELECT *,
           CASE WHEN NOT list_contains(header, 'Measurement date') THEN arrived_at
                WHEN regexp_full_match(given[1],
                        ' *\d{4}(-\d\d-|/\d\d/)\d\d[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)? *')
                THEN try_cast(replace(trim(given[1]), '/', '-') AS TIMESTAMP) END AS measurement_date,
           coalesce(given[2], 'UNKNOWN') AS station_code,
           coalesce(given[3], 'UNKNOWN') AS station_name,
           [CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                      AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
            FOR cell IN given[4:9]] AS numbers
    FROM bound
)
SELECT file_id, line_no, line_text, arrived_at, measurement_date, station_code, station_name, numbers,
       numbers[1] AS so2, numbers[2] AS no2, numbers[3] AS o3,
       numbers[4] AS co, numbers[5] AS pm10, numbers[6] AS pm25,
       CASE WHEN len(cells) <> len(header) OR NOT regexp_full_match(line_text, '([^"]|"[^"]*")*')
                 THEN 'malformed_row'
            WHEN measurement_date IS NULL THEN 'bad_timestamp'
            WHEN list_count(numbers) < list_count(given[4:9]) THEN 'bad_number'
            WHEN length(station_code) > 50 OR length(station_name) > 255 THEN 'too_long' END AS reason
FROM typed
