SELECT monitor_id, minute_ts,
    coalesce(fresh.speed_sum, stored.speed_sum) AS speed_sum,
    coalesce(fresh.vehicle_count, stored.vehicle_count) AS vehicle_count,
    CASE WHEN stored.speed_sum IS NULL THEN 'inserted' WHEN fresh.speed_sum IS NULL THEN 'kept' ELSE 'replaced' END
        AS action
FROM {{import_minute_store}} AS stored
FULL JOIN {{bucket_sum_count}} AS fresh USING (monitor_id, minute_ts)
