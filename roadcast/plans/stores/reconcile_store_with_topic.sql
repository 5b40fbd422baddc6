WITH s AS {{import_minute_store}}, t AS {{bucket_sum_count}}
SELECT monitor_id,
    count(*) FILTER (s.speed_sum = t.speed_sum AND s.vehicle_count = t.vehicle_count) AS n_equal,
    count(*) FILTER (s.speed_sum <> t.speed_sum OR s.vehicle_count <> t.vehicle_count) AS n_different,
    count(*) FILTER (t.speed_sum IS NULL) AS n_store_only,
    count(*) FILTER (s.speed_sum IS NULL) AS n_topic_only,
    (coalesce(sum(t.vehicle_count), 0) - coalesce(sum(s.vehicle_count), 0))::BIGINT AS vehicle_gap
FROM s FULL JOIN t USING (monitor_id, minute_ts)
WHERE minute_ts BETWEEN (SELECT min(minute_ts) FROM s) AND (SELECT max(minute_ts) FROM s)
    AND minute_ts BETWEEN (SELECT min(minute_ts) FROM t) AND (SELECT max(minute_ts) FROM t)
GROUP BY monitor_id
