SELECT store_key, store_field, write_id, written_at, store_value, count(*) OVER cell AS n_writes
FROM minute_store
WINDOW cell AS (PARTITION BY store_key, store_field)
QUALIFY write_id = max(write_id) OVER cell
