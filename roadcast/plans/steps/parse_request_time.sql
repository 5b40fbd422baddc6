SELECT request_id, request_time,
    CASE WHEN strftime(try_strptime(request_time, '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:%M') = request_time
        THEN try_strptime(request_time, '%Y-%m-%d %H:%M') AT TIME ZONE 'UTC' END AS forecast_ts
FROM forecast_requests
