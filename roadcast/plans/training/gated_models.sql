-- Every trained model with its version, its status and whether it can score its target's list.
SELECT m.*,
    coalesce(accuracy > 0.7 AND NOT isnan(accuracy), false) AS accepted,
    target_id || strftime(trained_at AT TIME ZONE 'UTC', '_%Y%m%d%H%M%S') AS version,
    accepted AND 1 = row_number() OVER (PARTITION BY target_id ORDER BY accepted DESC, trained_at DESC, model_id DESC)
        AS is_current,
    coalesce(len(neighbors) > 0 AND len(weights) = 18 * len(neighbors)
        AND len([w FOR w IN weights IF isfinite(w)]) = len(weights), false) AS usable
FROM trained_models AS m
LEFT JOIN monitor_relations USING (target_id)
