SELECT reading_id, printf('%04d', monitor_no) AS monitor_id, printf('%03d', r.speed) AS speed
FROM vehicle_readings AS r
WHERE monitor_no >= 0 AND r.speed >= 0
