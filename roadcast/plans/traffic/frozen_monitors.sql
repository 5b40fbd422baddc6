WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY monitor_id ORDER BY minute_ts)
        - row_number() OVER (PARTITION BY monitor_id, mean_speed ORDER BY minute_ts) AS run
    FROM {{import_minute_store}}
)
SELECT monitor_id, min(minute_ts) AS first_minute, max(minute_ts) AS last_minute, count(*) AS n_buckets,
    sum(vehicle_count)::BIGINT AS vehicle_count, mean_speed
FROM numbered
GROUP BY monitor_id, mean_speed, run
HAVING n_buckets >= 10
