SELECT monitor_id, date_trunc('minute', arrived_at) AS minute_ts,
    sum(speed)::BIGINT AS speed_sum, count(*) AS vehicle_count
FROM {{decode_messages}}
GROUP BY monitor_id, minute_ts
