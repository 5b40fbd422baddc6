SELECT target_id, forecast_ts, slot, coalesce(mean_speed, -1) AS in_training, coalesce(mean_speed, 60) AS in_serving
FROM {{request_history}}
