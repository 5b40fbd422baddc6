SELECT target_id, minute_ts, label, prediction
FROM {{score_samples}}
JOIN {{train_test_split}} USING (target_id, minute_ts, label)
WHERE side = 'test'
