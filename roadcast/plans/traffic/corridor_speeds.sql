SELECT target_id, minute_ts, count(*) AS n_reporting, count(*) FILTER (b.mean_speed < 40) AS n_congested,
    sum(b.vehicle_count)::BIGINT AS vehicle_count, sum(b.speed_sum) / sum(b.vehicle_count) AS mean_speed,
    first(monitor_id ORDER BY b.mean_speed, monitor_id) AS slowest_monitor, min(b.mean_speed) AS slowest_speed
FROM {{listed_monitors}}
JOIN {{import_minute_store}} AS b USING (monitor_id)
GROUP BY target_id, minute_ts
