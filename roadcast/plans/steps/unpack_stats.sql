SELECT monitor_id, minute_ts, speed_sum, vehicle_count, write_id
FROM {{parsed_minute_writes}}
WHERE reason IS NULL OR reason = 'empty'
