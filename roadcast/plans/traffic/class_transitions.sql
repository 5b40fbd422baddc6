WITH minutes AS {{classify_minutes}}
SELECT a.monitor_id, a.speed_class AS from_class, b.speed_class AS to_class, count(*) AS n,
    n / sum(n) OVER (PARTITION BY a.monitor_id, a.speed_class) AS probability
FROM minutes AS a
JOIN minutes AS b ON b.monitor_id = a.monitor_id AND b.minute_ts = a.minute_ts + INTERVAL 1 MINUTE
GROUP BY a.monitor_id, a.speed_class, b.speed_class
