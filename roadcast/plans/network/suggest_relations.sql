WITH buckets AS {{import_minute_store}}, listed AS {{listed_monitors}}, candidates AS (
    SELECT mine.target_id, theirs.monitor_id, bool_or(theirs.target_id = mine.target_id) AS already_listed
    FROM listed AS mine
    JOIN listed AS shared ON shared.monitor_id = mine.monitor_id
    JOIN listed AS theirs ON theirs.target_id = shared.target_id AND theirs.monitor_id <> mine.target_id
    GROUP BY mine.target_id, theirs.monitor_id
), correlated AS (
    SELECT target_id, c.monitor_id, count(*) AS n_pairs, corr(own.mean_speed, other.mean_speed) AS correlation,
        already_listed
    FROM candidates AS c
    JOIN buckets AS own ON own.monitor_id = target_id
    JOIN buckets AS other ON other.monitor_id = c.monitor_id AND other.minute_ts = own.minute_ts - INTERVAL 1 MINUTE
    GROUP BY target_id, c.monitor_id, already_listed
)
SELECT target_id,
    row_number() OVER (PARTITION BY target_id ORDER BY round(correlation, 9) DESC, monitor_id)::INTEGER AS place,
    monitor_id, n_pairs, correlation, already_listed
FROM correlated
WHERE n_pairs >= 30 AND isfinite(correlation)
QUALIFY place <= 4
