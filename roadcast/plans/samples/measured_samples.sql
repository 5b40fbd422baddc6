-- Every sample of the history, with null for the gaps in its speeds.
WITH buckets AS {{classify_minutes}}
SELECT s.target_id, own.minute_ts, own.speed_class AS label, own.mean_speed AS speed,
    list(b.mean_speed ORDER BY s.slot) AS speeds,
    own.minute_ts >= (SELECT max(minute_ts) FROM buckets) - INTERVAL 57 MINUTE AS in_last_hour
FROM {{feature_slots}} AS s
SEMI JOIN {{select_targets}} AS t ON t.target_id = s.target_id
JOIN buckets AS own ON own.monitor_id = s.target_id
LEFT JOIN buckets AS b ON b.monitor_id = s.monitor_id AND b.minute_ts = own.minute_ts - to_minutes(s.lag_minutes)
GROUP BY s.target_id, own.minute_ts, own.speed_class, own.mean_speed
