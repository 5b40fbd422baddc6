SELECT target_id, count(*) AS n_forecasts, count(speed_class) AS n_checked,
    count(*) FILTER (prediction = speed_class) AS n_exact,
    count(*) FILTER (prediction > 3 AND speed_class <= 3) AS n_missed_jams,
    count(*) FILTER (prediction <= 3 AND speed_class > 3) AS n_false_alarms,
    n_exact / nullif(n_checked, 0) AS accuracy,
    avg(abs(prediction - speed_class)) AS mean_class_error
FROM {{import_forecast_store}}
LEFT JOIN {{classify_minutes}} ON monitor_id = target_id AND minute_ts = forecast_ts
GROUP BY target_id
