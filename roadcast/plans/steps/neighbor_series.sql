SELECT target_id, pos, monitor_id, minute_ts, mean_speed
FROM {{expand_neighbors}}
JOIN {{import_minute_store}} USING (monitor_id)
