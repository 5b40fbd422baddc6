-- The buckets whose verdict differs from that of the minute before.
WITH minutes AS {{classify_minutes}}
SELECT b.monitor_id, b.minute_ts, a.free_flowing AS is_onset
FROM minutes AS a
JOIN minutes AS b ON b.monitor_id = a.monitor_id AND b.minute_ts = a.minute_ts + INTERVAL 1 MINUTE
WHERE a.free_flowing <> b.free_flowing
