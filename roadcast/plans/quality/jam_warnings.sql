SELECT target_id,
    count(*) FILTER (is_onset) AS n_onsets,
    count(*) FILTER (is_onset AND prediction <= 3) AS n_onsets_foreseen,
    count(*) FILTER (NOT is_onset) AS n_clearings,
    count(*) FILTER (NOT is_onset AND prediction > 3) AS n_clearings_foreseen
FROM {{import_forecast_store}}
JOIN {{verdict_changes}} ON monitor_id = target_id AND minute_ts = forecast_ts
GROUP BY target_id
