SELECT message_id, arrived_at, date_trunc('minute', arrived_at) AS minute_ts FROM traffic_messages
