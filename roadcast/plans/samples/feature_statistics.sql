SELECT target_id, slot, monitor_id, lag_minutes, count(*) AS n_samples, count(*) - count(speeds[slot + 1]) AS n_missing,
    avg(coalesce(speeds[slot + 1], -1)) AS mean_value, stddev_samp(coalesce(speeds[slot + 1], -1)) AS stddev_value
FROM {{measured_samples}}
JOIN {{feature_slots}} USING (target_id)
GROUP BY target_id, slot, monitor_id, lag_minutes
