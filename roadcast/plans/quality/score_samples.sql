SELECT target_id, minute_ts, model_id, label, {{predicted_class}} AS prediction
FROM {{history_samples}}
JOIN {{serving_models}} USING (target_id)
WHERE weights IS NOT NULL
