SELECT r.target_id, m.model_id, count(label) AS n_scored, count(*) FILTER (prediction = label) AS n_correct,
    n_correct / nullif(n_scored, 0) AS accuracy, coalesce(accuracy > 0.7, false) AS still_passes
FROM monitor_relations AS r
LEFT JOIN {{serving_models}} AS m USING (target_id)
LEFT JOIN {{score_samples}} AS s ON s.model_id = m.model_id AND s.minute_ts > m.trained_at
GROUP BY r.target_id, m.model_id
