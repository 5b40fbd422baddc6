SELECT model_id, version FROM {{gated_models}}
