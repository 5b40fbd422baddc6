SELECT monitor_id, date_trunc('minute', coalesce(sent_at, arrived_at)) AS minute_ts, sum(speed)::BIGINT AS speed_sum,
    count(*) AS vehicle_count
FROM {{decode_messages}}
WHERE sent_at IS NULL OR sent_at BETWEEN arrived_at - INTERVAL 2 MINUTE AND arrived_at + INTERVAL 2 MINUTE
GROUP BY monitor_id, minute_ts
