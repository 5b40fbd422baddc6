SELECT monitor_id, minute_ts, mean_speed FROM {{import_minute_store}}
