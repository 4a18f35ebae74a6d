WITH paired AS (
    SELECT later.day - earlier.day AS lag_days, earlier.pm25, later.cases
    FROM admission_days earlier
    JOIN admission_days later
      ON later.station_code = earlier.station_code AND later.day BETWEEN earlier.day AND earlier.day + 7
)
SELECT lag_days::INTEGER AS lag_days, count(cases) AS pairs,
       CASE WHEN min(pm25) < max(pm25) AND min(cases) < max(cases) THEN corr(pm25, cases) END AS correlation
FROM range(8) lags (lag_days)
LEFT JOIN paired USING (lag_days)
GROUP BY ALL
