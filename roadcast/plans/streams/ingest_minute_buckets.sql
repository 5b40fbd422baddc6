SELECT strftime(minute_ts AT TIME ZONE 'UTC', '%Y%m%d_') || monitor_id AS store_key,
    strftime(minute_ts AT TIME ZONE 'UTC', '%H%M') AS store_field, speed_sum || '_' || vehicle_count AS store_value
FROM {{bucket_sum_count}}
