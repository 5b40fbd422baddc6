SELECT model_id, target_id, accuracy, accepted FROM {{gated_models}}
