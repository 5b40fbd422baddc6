WITH minutes AS {{classify_minutes}}, per_class AS (
    SELECT target_id, model_id,
        count(*) FILTER (minute_ts <= trained_at AND minute_ts > trained_at - INTERVAL 58 MINUTE) AS earlier,
        count(*) FILTER (minute_ts > (SELECT max(minute_ts) FROM minutes) - INTERVAL 58 MINUTE) AS recent,
        sum(earlier) OVER (PARTITION BY target_id)::BIGINT AS n_then
    FROM {{serving_models}}
    LEFT JOIN minutes ON monitor_id = target_id
    GROUP BY target_id, model_id, speed_class
)
SELECT target_id, model_id, n_then, n_now,
    sum(abs(earlier / nullif(n_then, 0) - recent / nullif(n_now, 0))) / 2 AS drift
FROM (SELECT *, sum(recent) OVER (PARTITION BY target_id)::BIGINT AS n_now FROM per_class)
GROUP BY target_id, model_id, n_then, n_now
