SELECT message_id, producer_id, sent_at, arrived_at, payload FROM traffic_messages
