WITH fresh AS (
    SELECT printf('%04d', monitor_no) AS monitor_id, date_trunc('minute', passed_at) AS minute_ts,
        sum(speed)::BIGINT AS speed_sum, count(*) AS vehicle_count
    FROM vehicle_readings
    WHERE monitor_no >= 0 AND speed >= 0 AND passed_at IS NOT NULL
    GROUP BY monitor_id, minute_ts
)
SELECT monitor_id, minute_ts,
    coalesce(fresh.speed_sum, stored.speed_sum) AS speed_sum,
    coalesce(fresh.vehicle_count, stored.vehicle_count) AS vehicle_count,
    CASE WHEN stored.speed_sum IS NULL THEN 'inserted' WHEN fresh.speed_sum IS NULL THEN 'kept' ELSE 'replaced' END
        AS action
FROM {{import_minute_store}} AS stored
FULL JOIN fresh USING (monitor_id, minute_ts)
