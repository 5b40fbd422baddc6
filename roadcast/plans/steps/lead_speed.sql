SELECT monitor_id, minute_ts, speed_lead1 FROM {{lag_lead_speeds}}
