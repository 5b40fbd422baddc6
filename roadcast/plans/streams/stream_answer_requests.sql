SELECT request_id, target_id, forecast_ts,
    CASE WHEN status = 'ok' AND prediction IS NULL THEN 'no_model' ELSE status END AS status, prediction, free_flowing
FROM {{validate_requests}}
LEFT JOIN {{forecast_congestion}} USING (target_id, forecast_ts)
