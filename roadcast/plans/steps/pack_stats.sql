SELECT monitor_id, minute_ts, speed_sum || '_' || vehicle_count AS store_value FROM {{bucket_sum_count}}
