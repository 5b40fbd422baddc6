WITH buckets AS MATERIALIZED (FROM {{import_minute_store}} WHERE mean_speed > 0),
legs AS (
    SELECT l.target_id, m.monitor_id AS start_id, lead(m.monitor_id) OVER along AS end_id,
        lead(m.position_km) OVER along - m.position_km AS km
    FROM {{listed_monitors}} l
    JOIN {{placed_sites}} t ON t.monitor_id = l.target_id
    JOIN {{placed_sites}} m ON (m.monitor_id, m.road_id, m.direction) = (l.monitor_id, t.road_id, t.direction)
    WINDOW along AS (PARTITION BY l.target_id ORDER BY m.position_km, m.monitor_id)
),
stretches AS (SELECT target_id, sum(km) AS length_km, count(km) AS n_legs FROM legs GROUP BY ALL HAVING sum(km) > 0),
trips AS (
    SELECT target_id, a.minute_ts, count(*) AS n_legs, sum(30 * km / a.mean_speed + 30 * km / b.mean_speed) AS minutes
    FROM legs
    JOIN buckets a ON a.monitor_id = start_id
    JOIN buckets b ON b.monitor_id = end_id AND b.minute_ts = a.minute_ts
    GROUP BY ALL
)
SELECT target_id, date_trunc('hour', minute_ts) AS hour_start, length_km, count(*) AS n_timed,
    avg(minutes) AS mean_minutes,
    list(minutes ORDER BY minutes)[(count(*) + 1) // 2] AS median_minutes,
    list(minutes ORDER BY minutes)[(95 * count(*) + 99) // 100] AS p95_minutes,
    p95_minutes / median_minutes AS reliability_ratio
FROM trips JOIN stretches USING (target_id, n_legs)
GROUP BY target_id, hour_start, length_km
