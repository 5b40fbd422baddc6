WITH once AS (
    SELECT monitor_id, date_trunc('minute', arrived_at) AS minute_ts, count(*) AS n_records,
        least(floor(sum(speed) / count(*) / 10), 6) AS actual
    FROM {{stream_archive_readings}}
    GROUP BY monitor_id, minute_ts
)
SELECT monitor_id, sum(vehicle_count - n_records)::BIGINT AS n_repeats, count(*) AS n_minutes,
    count(*) FILTER (counted <> actual) AS n_class_changed,
    count(*) FILTER ((counted > 3) <> (actual > 3)) AS n_verdict_changed
FROM (SELECT *, least(floor(speed_sum / vehicle_count / 10), 6) AS counted FROM {{bucket_sum_count}})
JOIN once USING (monitor_id, minute_ts)
WHERE vehicle_count > n_records
GROUP BY monitor_id
