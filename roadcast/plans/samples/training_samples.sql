SELECT target_id, minute_ts, label, [coalesce(x, -1) FOR x IN speeds] AS features
FROM {{measured_samples}}
WHERE in_last_hour
