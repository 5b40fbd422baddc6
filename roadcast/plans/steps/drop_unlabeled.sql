SELECT target_id, minute_ts, mean_speed AS speed
FROM {{lookback_range}}
JOIN (SELECT *, monitor_id AS target_id FROM {{import_minute_store}}) USING (target_id, minute_ts)
