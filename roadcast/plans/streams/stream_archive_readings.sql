SELECT DISTINCT message_id, (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_day, arrived_at, sent_at, monitor_id, speed
FROM {{decode_messages}}
