-- Every write of the minute store, parsed, with its fault if it has one and whether it is its cell's last.
SELECT *,
    write_id = max(write_id) OVER (PARTITION BY store_key, store_field) AS visible,
    substr(store_key, 10) AS monitor_id,
    try_strptime(left(store_key, 8) || store_field, '%Y%m%d%H%M') AT TIME ZONE 'UTC' AS minute_ts,
    try_cast(split_part(store_value, '_', 1) AS BIGINT) AS speed_sum,
    try_cast(split_part(store_value, '_', 2) AS BIGINT) AS vehicle_count,
    CASE
        WHEN NOT regexp_full_match(store_key, '(?s)[0-9]{8}_.+') OR store_key LIKE '0000%'
            OR try_strptime(left(store_key, 8), '%Y%m%d') IS NULL THEN 'bad_key'
        WHEN NOT regexp_full_match(store_field, '([01][0-9]|2[0-3])[0-5][0-9]') THEN 'bad_field'
        WHEN NOT regexp_full_match(store_value, '[0-9]{1,12}_[0-9]{1,12}') THEN 'bad_value'
        WHEN vehicle_count = 0 THEN 'empty'
    END AS reason
FROM minute_store
