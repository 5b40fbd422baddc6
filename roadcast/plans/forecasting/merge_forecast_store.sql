WITH stored AS (
    SELECT store_key, store_field, arg_max(store_value, write_id) AS old_value FROM forecast_store GROUP BY ALL
), made AS (
    SELECT strftime(forecast_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS store_key, target_id AS store_field,
        prediction || '.0' AS new_value
    FROM {{forecast_congestion}}
    WHERE prediction IS NOT NULL
)
SELECT store_key, store_field, coalesce(new_value, old_value) AS store_value,
    CASE WHEN old_value IS NULL THEN 'inserted' WHEN new_value IS NULL THEN 'kept' ELSE 'replaced' END AS action
FROM stored FULL JOIN made USING (store_key, store_field)
