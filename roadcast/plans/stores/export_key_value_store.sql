SELECT 'minute' AS kind, strftime(minute_ts, '%Y%m%d_') || monitor_id AS store_key,
    strftime(minute_ts, '%H%M') AS store_field, speed_sum || '_' || vehicle_count AS store_value
FROM {{import_minute_store}}
UNION ALL
SELECT 'forecast', strftime(forecast_ts, '%Y-%m-%d %H:%M'), target_id, prediction || '.0' FROM {{import_forecast_store}}
UNION ALL
SELECT 'model', 'model', target_id, version FROM {{publish_models}} WHERE status = 'current'
