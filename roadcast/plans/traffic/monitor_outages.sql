WITH gaps AS (
    SELECT monitor_id, minute_ts + INTERVAL 1 MINUTE AS first_minute,
        coalesce(lead(minute_ts) OVER in_time - INTERVAL 1 MINUTE, max(minute_ts) OVER ()) AS last_minute,
        lead(minute_ts) OVER in_time IS NULL AS ongoing
    FROM {{import_minute_store}}
    WINDOW in_time AS (PARTITION BY monitor_id ORDER BY minute_ts)
)
SELECT monitor_id, first_minute, last_minute,
    ((epoch(last_minute) - epoch(first_minute)) / 60 + 1)::BIGINT AS n_minutes,
    ongoing, (SELECT count(*) FROM {{listed_monitors}} AS l WHERE l.monitor_id = gaps.monitor_id) AS n_targets
FROM gaps
WHERE n_minutes >= 3
