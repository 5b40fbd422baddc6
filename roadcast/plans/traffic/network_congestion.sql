WITH b AS {{import_minute_store}}
SELECT b.minute_ts, count(*) AS n_monitors, count(*) FILTER (b.mean_speed < 40) AS n_congested,
    n_congested / n_monitors AS congested_share,
    count(*) FILTER (b.mean_speed < 40 AND earlier.mean_speed >= 40) AS n_onsets,
    count(*) FILTER (b.mean_speed >= 40 AND earlier.mean_speed < 40) AS n_cleared,
    sum(b.vehicle_count)::BIGINT AS vehicle_count, sum(b.speed_sum) / sum(b.vehicle_count) AS mean_speed
FROM b
LEFT JOIN b AS earlier ON earlier.monitor_id = b.monitor_id AND earlier.minute_ts = b.minute_ts - INTERVAL 1 MINUTE
GROUP BY b.minute_ts
