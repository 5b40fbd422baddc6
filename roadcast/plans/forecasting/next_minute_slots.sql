-- The slots of every target's vector for the minute after the latest data; the speed is null in a gap.
WITH buckets AS {{import_minute_store}}, next AS (SELECT max(minute_ts) + INTERVAL 1 MINUTE AS forecast_ts FROM buckets)
SELECT s.*, forecast_ts, mean_speed
FROM {{feature_slots}} AS s
JOIN next ON forecast_ts IS NOT NULL
LEFT JOIN buckets AS b ON b.monitor_id = s.monitor_id AND b.minute_ts = forecast_ts - to_minutes(lag_minutes)
