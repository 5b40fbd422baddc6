SELECT monitor_id, minute_ts, CASE WHEN speed_sum / vehicle_count < 40 THEN 'congested' ELSE 'cleared' END AS alert,
    speed_sum / vehicle_count AS mean_speed
FROM {{bucket_sum_count}}
QUALIFY alert <> lag(alert, 1, 'cleared') OVER (PARTITION BY monitor_id ORDER BY minute_ts)
