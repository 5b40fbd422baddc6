SELECT store_key, store_field, write_id, store_value, reason
FROM {{parsed_minute_writes}}
WHERE visible AND reason IS NOT NULL
