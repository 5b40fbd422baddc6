SELECT target_id, forecast_ts, model_id, {{predicted_class}} AS prediction, prediction > 3 AS free_flowing
FROM {{serving_vectors}}
LEFT JOIN {{serving_models}} USING (target_id)
