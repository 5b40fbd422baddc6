WITH in_force AS (
    SELECT s.target_id, minute_ts, model_id, label, [coalesce(x, 60) FOR x IN speeds] AS features,
        CASE WHEN usable THEN weights END AS weights
    FROM {{measured_samples}} AS s
    LEFT JOIN (FROM {{gated_models}} WHERE accepted) AS m ON m.target_id = s.target_id AND trained_at <= minute_ts
    QUALIFY 1 = row_number() OVER (PARTITION BY s.target_id, minute_ts ORDER BY trained_at DESC, model_id DESC)
)
SELECT target_id, minute_ts, model_id, label, {{predicted_class}} AS prediction FROM in_force
