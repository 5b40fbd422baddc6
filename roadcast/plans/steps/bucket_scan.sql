WITH buckets AS {{nonempty_buckets}}
SELECT * FROM buckets
WHERE monitor_id IN (SELECT monitor_id FROM {{listed_monitors}})
    AND (minute_ts AT TIME ZONE 'UTC')::DATE = (SELECT (max(minute_ts) AT TIME ZONE 'UTC')::DATE FROM buckets)
