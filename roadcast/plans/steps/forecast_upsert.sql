WITH made AS (SELECT * EXCLUDE (n_missing) FROM {{forecast_next_minute}} WHERE prediction IS NOT NULL)
SELECT * FROM made
UNION ALL BY NAME
SELECT * FROM {{import_forecast_store}} ANTI JOIN made USING (target_id, forecast_ts)
