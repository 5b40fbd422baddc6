WITH days AS (
    SELECT DISTINCT target_id, (forecast_ts AT TIME ZONE 'UTC')::DATE AS day
    FROM {{validate_requests}}
    WHERE status = 'ok'
)
SELECT target_id, pos, minute_ts, monitor_id, vehicle_count, mean_speed
FROM days
JOIN {{expand_neighbors}} USING (target_id)
JOIN {{import_minute_store}} USING (monitor_id)
WHERE (minute_ts AT TIME ZONE 'UTC')::DATE = day
