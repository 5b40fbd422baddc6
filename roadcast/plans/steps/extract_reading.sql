SELECT message_id, monitor_id, speed, reason FROM {{inspected_messages}}
