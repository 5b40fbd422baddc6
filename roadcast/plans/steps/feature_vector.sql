WITH buckets AS {{import_minute_store}}, slots AS {{feature_slots}}, fed AS (
    SELECT DISTINCT target_id, minute_ts + to_minutes(lag_minutes) AS forecast_ts
    FROM slots
    JOIN buckets USING (monitor_id)
)
SELECT target_id, forecast_ts, list(coalesce(mean_speed, 60) ORDER BY slot) AS features,
    (count(*) - count(mean_speed))::INTEGER AS n_missing
FROM fed
JOIN slots USING (target_id)
LEFT JOIN buckets AS b ON b.monitor_id = slots.monitor_id AND b.minute_ts = forecast_ts - to_minutes(lag_minutes)
GROUP BY target_id, forecast_ts
