SELECT target_id, coalesce(n_test, 0) AS n_test, accuracy
FROM monitor_relations
LEFT JOIN {{accuracy}} USING (target_id)
