SELECT target_id, (generate_subscripts(neighbors, 1) - 1)::INTEGER AS pos, unnest(neighbors) AS monitor_id
FROM monitor_relations
