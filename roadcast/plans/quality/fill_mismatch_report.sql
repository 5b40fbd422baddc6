WITH as_served AS (
    SELECT target_id, minute_ts, list_count(speeds) < len(speeds) AS has_gaps, {{predicted_class}} AS served
    FROM (SELECT *, [coalesce(x, 60) FOR x IN speeds] AS features FROM {{measured_samples}})
    JOIN {{serving_models}} USING (target_id)
)
SELECT target_id, count(*) AS n_samples,
    count(*) FILTER (has_gaps) AS n_with_gaps,
    count(*) FILTER (prediction <> served) AS n_class_changed,
    count(*) FILTER ((prediction > 3) <> (served > 3)) AS n_verdict_changed,
    count(*) FILTER (prediction = label) AS n_correct_train_fill,
    count(*) FILTER (served = label) AS n_correct_serve_fill
FROM {{score_samples}}
JOIN as_served USING (target_id, minute_ts)
GROUP BY target_id
