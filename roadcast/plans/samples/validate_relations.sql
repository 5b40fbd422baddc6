SELECT target_id,
    count(pos)::INTEGER AS n_neighbors,
    count(*) FILTER (monitor_id = target_id)::INTEGER AS n_self,
    (count(pos) - count(monitor_id))::INTEGER AS n_null,
    (count(monitor_id) - count(DISTINCT monitor_id))::INTEGER AS n_repeats,
    count(monitor_id) FILTER (monitor_id NOT IN (SELECT monitor_id FROM {{import_minute_store}}))::INTEGER AS n_silent,
    n_self = 1 AS trainable
FROM monitor_relations
LEFT JOIN {{expand_neighbors}} USING (target_id)
GROUP BY target_id
