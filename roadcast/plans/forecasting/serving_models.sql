-- Each target's current model, with its weights if they are usable.
SELECT target_id, model_id, trained_at, CASE WHEN usable THEN weights END AS weights
FROM {{gated_models}}
WHERE is_current
