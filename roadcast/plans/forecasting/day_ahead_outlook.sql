WITH buckets AS (
    SELECT *, max(minute_ts::DATE) OVER () + 1 - minute_ts::DATE AS age FROM {{import_minute_store of minute_history}}
)
SELECT monitor_id, minute_ts + to_days(age::INT) AS forecast_ts, count(*) AS n_days,
    count(*) FILTER (mean_speed < 40) / count(*) AS congested_share,
    sum(speed_sum) / sum(vehicle_count) AS expected_speed,
    least(floor(expected_speed / 10), 6)::INT AS prediction,
    prediction > 3 AS free_flowing
FROM buckets
WHERE age % 7 = 0
GROUP BY monitor_id, forecast_ts
