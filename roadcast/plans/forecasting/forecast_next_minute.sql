WITH vectors AS (
    SELECT target_id, forecast_ts, list(coalesce(mean_speed, 60) ORDER BY slot) AS features,
        (count(*) - count(mean_speed))::INTEGER AS n_missing
    FROM {{next_minute_slots}}
    GROUP BY target_id, forecast_ts
)
SELECT target_id, forecast_ts, n_missing, model_id, {{predicted_class}} AS prediction, prediction > 3 AS free_flowing
FROM vectors
LEFT JOIN {{serving_models}} USING (target_id)
