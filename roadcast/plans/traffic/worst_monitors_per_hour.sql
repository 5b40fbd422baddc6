SELECT hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, sum(vehicle_count) DESC, monitor_id)::INTEGER
        AS place,
    monitor_id, count(*) AS congested_minutes, sum(vehicle_count)::BIGINT AS delayed_vehicles
FROM (SELECT *, to_timestamp(floor(epoch(minute_ts) / 3600) * 3600) AS hour_start FROM {{import_minute_store}})
WHERE mean_speed < 40
GROUP BY hour_start, monitor_id
QUALIFY place <= 10
