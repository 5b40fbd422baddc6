SELECT target_id, version, model_id FROM {{gated_models}} WHERE is_current
