SELECT r.id, r.station_code, r.measurement_date, r.pm25,
       w.observation_id, w.observed_at, w.temperature_c, w.wind_speed_ms, w.humidity_pct
FROM raw_readings r
LEFT JOIN weather_observations w
       ON w.station_code = r.station_code
      AND w.observed_at BETWEEN r.measurement_date - INTERVAL 3 HOUR AND r.measurement_date
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY w.observed_at DESC, w.observation_id DESC) = 1
