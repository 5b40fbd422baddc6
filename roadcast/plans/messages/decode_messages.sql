SELECT message_id, producer_id, sent_at, arrived_at, monitor_id, speed FROM {{inspected_messages}} WHERE reason IS NULL
