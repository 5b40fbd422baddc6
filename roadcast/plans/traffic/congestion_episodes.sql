WITH buckets AS {{import_minute_store}}, congested AS (
    SELECT *, epoch(minute_ts) - 60 * row_number() OVER (PARTITION BY monitor_id ORDER BY minute_ts) AS episode
    FROM buckets
    WHERE mean_speed < 40
), episodes AS (
    SELECT monitor_id, min(minute_ts) AS first_minute, max(minute_ts) AS last_minute, count(*) AS n_minutes,
        sum(c.vehicle_count)::BIGINT AS vehicle_count, sum(speed_sum) / sum(c.vehicle_count) AS mean_speed,
        min(c.mean_speed) AS lowest_speed
    FROM congested AS c
    GROUP BY monitor_id, episode
)
SELECT e.*, b.minute_ts IS NOT NULL AS cleared
FROM episodes AS e
LEFT JOIN buckets AS b ON b.monitor_id = e.monitor_id AND b.minute_ts = e.last_minute + INTERVAL 1 MINUTE
