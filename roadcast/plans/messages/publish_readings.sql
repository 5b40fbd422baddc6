SELECT reading_id, passed_at AS sent_at, printf('{"monitor_id":"%04d","speed":"%03d"}', monitor_no, speed) AS payload
FROM vehicle_readings
WHERE monitor_no >= 0 AND speed >= 0
