-- What becomes of each record when all files are loaded into an empty table.
SELECT *,
       CASE WHEN reason IS NOT NULL THEN 'failed'
            WHEN list_count(numbers) < 6 THEN 'incomplete'
            WHEN row_number() OVER (PARTITION BY reason, measurement_date, station_code, numbers
                                    ORDER BY arrived_at, file_id, line_no) = 1 THEN 'first'
            ELSE 'repeat' END AS outcome
FROM csv_records
