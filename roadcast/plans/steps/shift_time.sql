SELECT DISTINCT target_id, forecast_ts, lag AS lag_minutes, forecast_ts - to_minutes(lag) AS minute_ts
FROM {{validate_requests}}, (VALUES (1), (2), (3)) AS lags(lag)
WHERE status = 'ok'
