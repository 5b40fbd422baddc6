SELECT target_id, forecast_ts, prediction, write_id, free_flowing FROM {{parsed_forecast_writes}} WHERE sound
