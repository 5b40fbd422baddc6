SELECT DISTINCT request_id, q.target_id, forecast_ts,
    CASE
        WHEN forecast_ts IS NULL THEN 'bad_time'
        WHEN r.target_id IS NULL THEN 'unknown_target'
        WHEN coalesce(len(neighbors), 0) = 0 THEN 'no_neighbors'
        ELSE 'ok'
    END AS status
FROM forecast_requests AS q
JOIN (SELECT DISTINCT * FROM {{parse_request_time}}) USING (request_id)
LEFT JOIN monitor_relations AS r ON r.target_id = q.target_id
