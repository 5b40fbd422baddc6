WITH gates AS (
    SELECT unnest(range(50, 100, 5))::INTEGER AS threshold_pct
), served AS (
    SELECT threshold_pct, target_id, count(*) AS n, first(accuracy ORDER BY trained_at DESC, model_id DESC) AS newest
    FROM gates
    JOIN trained_models ON accuracy > threshold_pct / 100 AND NOT isnan(accuracy)
    WHERE target_id IN (SELECT target_id FROM monitor_relations)
    GROUP BY threshold_pct, target_id
)
SELECT threshold_pct, coalesce(sum(n), 0)::BIGINT AS n_passed, count(target_id) AS n_covered,
    (SELECT count(*) FROM monitor_relations) - count(target_id) AS n_uncovered, avg(newest) AS mean_accuracy
FROM gates
LEFT JOIN served USING (threshold_pct)
GROUP BY threshold_pct
