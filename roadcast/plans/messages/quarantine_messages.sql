SELECT message_id, producer_id, arrived_at, payload, reason FROM {{inspected_messages}} WHERE reason IS NOT NULL
