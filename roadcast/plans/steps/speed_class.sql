SELECT monitor_id, minute_ts, speed_class FROM {{classify_minutes}}
