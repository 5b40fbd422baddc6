WITH buckets AS {{import_minute_store}}
SELECT target_id, l.monitor_id, lag AS lag_minutes, count(other.mean_speed) AS n_pairs,
    nullif(corr(own.mean_speed, other.mean_speed), 'NaN') AS correlation
FROM (SELECT *, unnest([1, 2, 3]) AS lag FROM {{listed_monitors}}) AS l
LEFT JOIN buckets AS own ON own.monitor_id = target_id
LEFT JOIN buckets AS other ON other.monitor_id = l.monitor_id AND other.minute_ts = own.minute_ts - to_minutes(lag)
GROUP BY target_id, l.monitor_id, lag
