SELECT model_id, target_id, CASE WHEN accepted THEN version END AS version,
    CASE WHEN is_current THEN 'current' WHEN accepted THEN 'superseded' ELSE 'rejected' END AS status
FROM {{gated_models}}
