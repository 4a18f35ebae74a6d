SELECT request_id, count(c.id) AS total_records,
       round(favg(level)::DECIMAL(38, 10), 2)::DOUBLE AS avg_aqi,
       max(level)::DOUBLE AS max_aqi,
       round(favg(pm25_clean)::DECIMAL(38, 10), 2)::DOUBLE AS avg_pm25
FROM dashboard_requests
LEFT JOIN (SELECT request_id, id, level, pm25_clean
           FROM dashboard_requests r
           JOIN cleaned c ON c.day BETWEEN r.start_date AND r.end_date
           WHERE (coalesce(r.station_code, '') = '' OR r.station_code = c.station_code)
             AND (coalesce(len(r.categories), 0) = 0 OR list_contains(r.categories, c.category))) c
     USING (request_id)
GROUP BY request_id
