-- What each slot of each target's vectors holds.
SELECT target_id, ((3 - lag) * len(neighbors) + pos)::INTEGER AS slot, monitor_id, lag AS lag_minutes
FROM {{expand_neighbors}}
JOIN monitor_relations USING (target_id), (VALUES (1), (2), (3)) AS lags(lag)
