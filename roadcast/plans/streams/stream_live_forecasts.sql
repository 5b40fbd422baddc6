WITH buckets AS {{bucket_sum_count}}, slots AS {{feature_slots}}, fed AS (
    SELECT DISTINCT target_id, minute_ts + to_minutes(lag_minutes) AS forecast_ts
    FROM slots
    JOIN buckets USING (monitor_id)
), vectors AS (
    SELECT target_id, forecast_ts, list(coalesce(speed_sum / vehicle_count, 60) ORDER BY slot) AS features,
        (count(*) - count(speed_sum))::INTEGER AS n_missing
    FROM fed
    JOIN slots USING (target_id)
    LEFT JOIN buckets AS b ON b.monitor_id = slots.monitor_id AND b.minute_ts = forecast_ts - to_minutes(lag_minutes)
    GROUP BY target_id, forecast_ts
)
SELECT target_id, forecast_ts, n_missing, model_id, {{predicted_class}} AS prediction, prediction > 3 AS free_flowing
FROM vectors
JOIN {{serving_models}} USING (target_id)
WHERE weights IS NOT NULL
