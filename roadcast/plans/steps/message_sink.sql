SELECT passed_at AS sent_at, printf('%04d', monitor_no) AS monitor_id, speed
FROM vehicle_readings
WHERE monitor_no >= 0 AND speed >= 0
