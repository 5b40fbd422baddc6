-- Each target with each monitor that it lists, once.
SELECT DISTINCT target_id, monitor_id FROM {{expand_neighbors}} WHERE monitor_id IS NOT NULL
