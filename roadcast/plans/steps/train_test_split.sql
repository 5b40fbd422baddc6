SELECT * FROM {{split_samples}} SEMI JOIN {{lookback_range}} USING (target_id, minute_ts)
