SELECT monitor_id, minute_ts, speed_sum, vehicle_count FROM {{import_minute_store}}
