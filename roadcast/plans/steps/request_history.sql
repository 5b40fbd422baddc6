SELECT target_id, forecast_ts, slot, monitor_id, minute_ts, mean_speed
FROM {{shift_time}}
JOIN {{feature_slots}} USING (target_id, lag_minutes)
LEFT JOIN {{import_minute_store}} USING (monitor_id, minute_ts)
