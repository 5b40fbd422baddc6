-- Every write of the forecast store, parsed, and whether it is its cell's last.
SELECT write_id,
    write_id = max(write_id) OVER (PARTITION BY store_key, store_field) AS visible,
    store_field AS target_id,
    CASE WHEN strftime(try_strptime(store_key, '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:%M') = store_key
        THEN try_strptime(store_key, '%Y-%m-%d %H:%M') AT TIME ZONE 'UTC' END AS forecast_ts,
    list_position(['0.0', '1.0', '2.0', '3.0', '4.0', '5.0', '6.0'], store_value) - 1 AS prediction,
    prediction > 3 AS free_flowing,
    forecast_ts IS NOT NULL AND prediction IS NOT NULL AS sound
FROM forecast_store
