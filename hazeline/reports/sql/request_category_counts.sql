SELECT request_id, category AS pollution_category, sum(readings)::BIGINT AS readings
FROM dashboard_requests r
JOIN (SELECT day, station_code, category, count(*) AS readings FROM cleaned GROUP BY ALL) c
  ON c.day BETWEEN r.start_date AND r.end_date
WHERE (coalesce(r.station_code, '') = '' OR r.station_code = c.station_code)
  AND (coalesce(len(r.categories), 0) = 0 OR list_contains(r.categories, c.category))
GROUP BY ALL
