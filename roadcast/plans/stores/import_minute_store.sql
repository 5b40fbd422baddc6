SELECT monitor_id, minute_ts, speed_sum, vehicle_count, speed_sum / vehicle_count AS mean_speed
FROM {{parsed_minute_writes}}
WHERE visible AND reason IS NULL
