WITH onsets AS (FROM {{verdict_changes}} WHERE is_onset), followed AS (
    SELECT src, dst, min(epoch(b.minute_ts) - epoch(a.minute_ts)) / 60 AS delay
    FROM {{network_links}}
    JOIN onsets AS a ON a.monitor_id = src
    LEFT JOIN onsets AS b ON b.monitor_id = dst AND epoch(b.minute_ts) - epoch(a.minute_ts) BETWEEN 60 AND 300
    WHERE src <> dst
    GROUP BY src, dst, a.minute_ts
)
SELECT src AS from_monitor, dst AS to_monitor, count(*) AS n_onsets, count(delay) AS n_followed,
    avg(delay) AS mean_delay_minutes
FROM followed
GROUP BY src, dst
