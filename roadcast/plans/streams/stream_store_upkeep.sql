SELECT minute_ts::DATE AS day, count(*) AS n_stored, count(*) FILTER (reason IS NULL) AS n_buckets,
    count(DISTINCT monitor_id) FILTER (reason IS NULL) AS n_monitors,
    coalesce(sum(speed_sum) FILTER (reason IS NULL), 0)::BIGINT AS speed_sum,
    coalesce(sum(vehicle_count) FILTER (reason IS NULL), 0)::BIGINT AS vehicle_count
FROM {{parsed_minute_writes of minute_history}}
WHERE visible AND coalesce(reason, '') NOT IN ('bad_key', 'bad_field')
GROUP BY day
