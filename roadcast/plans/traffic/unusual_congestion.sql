WITH buckets AS MATERIALIZED (
    SELECT *, strftime(minute_ts, '%H%M') AS time_of_day FROM {{import_minute_store of minute_history}}
)
SELECT b.monitor_id, b.minute_ts, b.mean_speed, count(p.mean_speed) AS n_other_days,
    count(*) FILTER (p.mean_speed < 40) AS n_congested_days,
    median(p.mean_speed) AS usual_speed,
    CASE WHEN n_other_days = 0 THEN 'unknown' WHEN round(usual_speed, 9) < 40 THEN 'recurring' ELSE 'incident' END AS kind
FROM buckets b
LEFT JOIN buckets p ON p.monitor_id = b.monitor_id AND p.time_of_day = b.time_of_day AND p.minute_ts != b.minute_ts
WHERE b.mean_speed < 40
GROUP BY b.monitor_id, b.minute_ts, b.mean_speed
