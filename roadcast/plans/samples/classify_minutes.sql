SELECT monitor_id, minute_ts, mean_speed, least(floor(mean_speed / 10), 6)::INTEGER AS speed_class,
    speed_class > 3 AS free_flowing
FROM {{import_minute_store}}
