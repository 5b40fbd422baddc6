WITH seen AS (SELECT monitor_id, max(arrived_at) AS last_seen FROM {{decode_messages}} GROUP BY monitor_id)
SELECT monitor_id, last_seen, vehicle_count, speed_sum / vehicle_count AS mean_speed,
    least(floor(mean_speed / 10), 6)::INTEGER AS speed_class,
    last_seen < max(last_seen) OVER () - INTERVAL 3 MINUTE AS silent
FROM seen
JOIN {{bucket_sum_count}} USING (monitor_id)
WHERE minute_ts = date_trunc('minute', last_seen)
