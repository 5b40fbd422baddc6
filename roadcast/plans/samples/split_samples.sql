SELECT target_id, minute_ts, label,
    CASE WHEN ('0x' || md5('11|' || target_id || '|' || epoch(minute_ts)::BIGINT // 60)[1:8])::BIGINT % 100 < 70
        THEN 'train' ELSE 'test' END AS side
FROM {{measured_samples}}
