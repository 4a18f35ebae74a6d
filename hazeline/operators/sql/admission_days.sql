-- Station days with their number of respiratory admissions.
SELECT d.station_code, d.day, d.pm25, count(DISTINCT a.admission_id) AS cases
FROM measured_days d
LEFT JOIN admissions a
       ON a.station_code = d.station_code
      AND a.admitted_at::DATE = d.day
      AND lower(trim(a.diagnosis_group, ' ')) = 'respiratory'
GROUP BY ALL
