WITH samples AS (
    SELECT s.*, c.speed_class AS previous_class, count(*) OVER (PARTITION BY target_id, label) AS n_label
    FROM {{score_samples}} AS s
    JOIN {{classify_minutes}} AS c ON c.monitor_id = s.target_id AND c.minute_ts = s.minute_ts - INTERVAL 1 MINUTE
)
SELECT target_id, count(*) AS n_samples,
    count(*) FILTER (prediction = label) / n_samples AS model_accuracy,
    count(*) FILTER (previous_class = label) / n_samples AS persistence_accuracy,
    first(label ORDER BY n_label DESC, label) AS majority_class,
    max(n_label) / n_samples AS majority_accuracy
FROM samples
GROUP BY target_id
