SELECT monitor_id, minute_ts, speed_lag3, speed_lag2, speed_lag1 FROM {{lag_lead_speeds}}
