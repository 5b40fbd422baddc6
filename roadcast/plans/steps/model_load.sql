SELECT target_id, version, model_id, trained_at, accuracy, weights FROM {{gated_models}} WHERE is_current
