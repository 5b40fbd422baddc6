WITH monthless AS (
    SELECT *, (written_at AT TIME ZONE 'UTC')::DATE AS written_on, store_key[1:5] || store_key[8:9] AS year_and_day
    FROM minute_store
    WHERE regexp_full_match(store_key, '(?s)[0-9]{9}_.+')
)
SELECT write_id, store_key, store_field, store_value,
    CASE
        WHEN left(store_field, 2) <> store_key[6:7] THEN NULL
        WHEN strftime(written_on, '0%Y%d') = year_and_day THEN strftime(written_on, '%Y%m%d')
        WHEN strftime(written_on - 1, '0%Y%d') = year_and_day THEN strftime(written_on - 1, '%Y%m%d')
    END || substr(store_key, 10) AS repaired_key
FROM monthless
