SELECT target_id, forecast_ts, list(coalesce(mean_speed, 60) ORDER BY slot) AS features,
    (count(*) - count(mean_speed))::INTEGER AS n_missing
FROM {{request_history}}
GROUP BY target_id, forecast_ts
