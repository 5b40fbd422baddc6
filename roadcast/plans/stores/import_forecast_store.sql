SELECT target_id, forecast_ts, prediction, free_flowing FROM {{parsed_forecast_writes}} WHERE visible AND sound
