WITH b AS {{import_minute_store}}
SELECT b.monitor_id, b.minute_ts, b.mean_speed, b3.mean_speed AS speed_lag3, b2.mean_speed AS speed_lag2,
    b1.mean_speed AS speed_lag1, a1.mean_speed AS speed_lead1
FROM b
LEFT JOIN b AS b3 ON b3.monitor_id = b.monitor_id AND b3.minute_ts = b.minute_ts - INTERVAL 3 MINUTE
LEFT JOIN b AS b2 ON b2.monitor_id = b.monitor_id AND b2.minute_ts = b.minute_ts - INTERVAL 2 MINUTE
LEFT JOIN b AS b1 ON b1.monitor_id = b.monitor_id AND b1.minute_ts = b.minute_ts - INTERVAL 1 MINUTE
LEFT JOIN b AS a1 ON a1.monitor_id = b.monitor_id AND a1.minute_ts = b.minute_ts + INTERVAL 1 MINUTE
