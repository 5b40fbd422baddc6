SELECT target_id, label, prediction, count(*) AS n,
    n / sum(n) OVER (PARTITION BY target_id, label) AS share_of_label,
    n / sum(n) OVER (PARTITION BY target_id, prediction) AS share_of_prediction
FROM {{score_samples}}
GROUP BY target_id, label, prediction
