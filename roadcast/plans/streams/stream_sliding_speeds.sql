SELECT monitor_id, date_trunc('minute', arrived_at) + to_minutes(ahead) AS window_end, count(*) AS vehicle_count,
    avg(speed) AS mean_speed, mean_speed >= 40 AS free_flowing
FROM {{decode_messages}}, (VALUES (1), (2), (3)) AS windows(ahead)
GROUP BY monitor_id, window_end
