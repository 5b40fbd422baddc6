SELECT target_id, model_id, weights IS NOT NULL AS usable
FROM monitor_relations
LEFT JOIN {{serving_models}} USING (target_id)
