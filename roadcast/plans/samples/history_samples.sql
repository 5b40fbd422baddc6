SELECT target_id, minute_ts, label, [coalesce(x, -1) FOR x IN speeds] AS features,
    (len(speeds) - list_count(speeds))::INTEGER AS n_missing
FROM {{measured_samples}}
