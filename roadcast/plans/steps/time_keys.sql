SELECT message_id, strftime(arrived_at AT TIME ZONE 'UTC', '%Y%m%d_') || monitor_id AS store_key,
    strftime(arrived_at AT TIME ZONE 'UTC', '%H%M') AS store_field
FROM {{decode_messages}}
