SELECT monitor_id, grain, to_timestamp(floor(epoch(minute_ts) / seconds) * seconds) AS period_start,
    count(*) AS n_minutes, count(*) FILTER (b.mean_speed < 40) AS congested_minutes,
    sum(b.speed_sum)::BIGINT AS speed_sum, sum(b.vehicle_count)::BIGINT AS vehicle_count,
    sum(b.speed_sum) / sum(b.vehicle_count) AS mean_speed
FROM {{import_minute_store}} AS b,
    (VALUES ('quarter_hour', 900), ('hour', 3600), ('day', 86400)) AS grains(grain, seconds)
GROUP BY monitor_id, grain, period_start
