SELECT model_id, target_id, count(*) AS n_samples, count(*) FILTER (prediction = label) AS n_correct,
    n_correct / n_samples AS recent_accuracy,
    row_number() OVER (PARTITION BY target_id ORDER BY n_correct DESC, trained_at DESC, model_id DESC)::INTEGER
        AS place,
    is_current
FROM (
    SELECT *, {{predicted_class}} AS prediction
    FROM {{training_samples}}
    JOIN {{gated_models}} USING (target_id)
    WHERE usable
)
GROUP BY model_id, target_id, trained_at, is_current
