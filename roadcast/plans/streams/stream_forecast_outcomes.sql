SELECT target_id, forecast_ts, prediction, least(floor(speed_sum / vehicle_count / 10), 6)::INTEGER AS actual_class,
    free_flowing = (actual_class > 3) AS verdict_right
FROM {{import_forecast_store}}
JOIN {{bucket_sum_count}} ON monitor_id = target_id AND minute_ts = forecast_ts
