SELECT target_id, as_of - to_minutes(back) AS minute_ts
FROM {{select_targets}}, range(58) AS minutes(back), (SELECT max(minute_ts) AS as_of FROM {{import_minute_store}})
WHERE as_of IS NOT NULL
