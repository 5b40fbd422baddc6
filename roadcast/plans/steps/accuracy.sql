SELECT target_id, count(*) AS n_test, count(*) FILTER (prediction = label) / n_test AS accuracy
FROM {{score}}
GROUP BY target_id
