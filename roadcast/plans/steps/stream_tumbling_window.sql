SELECT * FROM {{bucket_sum_count}}
WHERE minute_ts + INTERVAL 3 MINUTE <= (SELECT max(arrived_at) FROM {{decode_messages}})
