SELECT strftime(passed_at AT TIME ZONE 'UTC', '%Y%m%d') || printf('_%04d', monitor_no) AS store_key,
    strftime(passed_at AT TIME ZONE 'UTC', '%H%M') AS store_field,
    sum(speed) || '_' || count(*) AS store_value
FROM vehicle_readings
WHERE monitor_no >= 0 AND speed >= 0 AND passed_at IS NOT NULL
GROUP BY store_key, store_field
