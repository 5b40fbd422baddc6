WITH runs AS (
    SELECT target_id, count(*) AS runs, count(*) FILTER (accepted) AS passed,
        max(model_id) FILTER (is_current) AS model_id, bool_or(is_current AND usable) AS works
    FROM {{gated_models}}
    GROUP BY target_id
), demand AS (
    SELECT target_id, count(DISTINCT request_id) AS requests FROM forecast_requests GROUP BY target_id
)
SELECT target_id, coalesce(runs, 0) AS n_runs, coalesce(passed, 0) AS n_accepted, model_id,
    coalesce(requests, 0) AS n_requests,
    CASE
        WHEN r.target_id IS NULL THEN 'retired'
        WHEN coalesce(len(neighbors), 0) = 0 THEN 'no_neighbors'
        WHEN n_runs = 0 THEN 'never_trained'
        WHEN n_accepted = 0 THEN 'none_accepted'
        WHEN NOT works THEN 'unusable'
        ELSE 'ok'
    END AS status
FROM monitor_relations AS r
FULL JOIN runs USING (target_id)
LEFT JOIN demand USING (target_id)
